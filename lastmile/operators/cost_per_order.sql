-- Expense total and count per order through a real order -> delivery -> expense fan-out.
SELECT o.order_id, o.recipient_name, o.status AS order_status, o.declared_value_vnd, o.is_fragile, o.is_high_value,
       CAST(coalesce(sum(coalesce(e.amount, 0)), 0) AS DECIMAL(22,2)) AS total_expense_vnd,
       CAST(count(e.expense_id) AS BIGINT) AS expense_count
FROM parcel_orders o
LEFT JOIN deliveries d ON d.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT * FROM expenses) e ON e.delivery_id = d.delivery_id
GROUP BY o.order_id, o.recipient_name, o.status, o.declared_value_vnd, o.is_fragile, o.is_high_value

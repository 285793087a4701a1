-- The ten orders with the highest expense totals.
WITH cpo AS (
    SELECT o.order_id, o.recipient_name, o.status AS order_status,
           CAST(coalesce(sum(coalesce(e.amount, 0)), 0) AS DECIMAL(22,2)) AS total_expense_vnd,
           CAST(count(e.expense_id) AS BIGINT) AS expense_count
    FROM parcel_orders o LEFT JOIN deliveries d ON d.order_id = o.order_id
    LEFT JOIN (SELECT DISTINCT * FROM expenses) e ON e.delivery_id = d.delivery_id
    GROUP BY o.order_id, o.recipient_name, o.status
)
SELECT CAST(row_number() OVER (ORDER BY total_expense_vnd DESC, order_id) AS INTEGER) AS rank,
       order_id, recipient_name, order_status, total_expense_vnd, expense_count
FROM cpo ORDER BY rank LIMIT 10

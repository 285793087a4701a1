-- Order history counted through the real attempt x issue fan-out of its joins.
SELECT o.customer_id, o.order_id, o.order_date, o.status AS order_status, o.declared_value_vnd, c.category_name,
       d.delivery_id, d.status AS delivery_status, d.scheduled_date,
       CAST(count(a.attempt_id) AS BIGINT) AS attempt_count, CAST(count(i.issue_id) AS BIGINT) AS issue_count
FROM parcel_orders o
JOIN order_categories c ON c.category_id = o.category_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT * FROM delivery_attempts) a ON a.delivery_id = d.delivery_id
LEFT JOIN order_issues i ON i.order_id = o.order_id
GROUP BY o.customer_id, o.order_id, o.order_date, o.status, o.declared_value_vnd, c.category_name,
         d.delivery_id, d.status, d.scheduled_date

-- Stored rows of each table (copies included) and rows of four derived views.
SELECT 'order_categories' AS object_name, CAST(count(*) AS BIGINT) AS row_count FROM order_categories
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'customer_preferences', count(*) FROM customer_preferences
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'parcel_orders', count(*) FROM parcel_orders
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'delivery_attempts', count(*) FROM delivery_attempts
UNION ALL SELECT 'order_issues', count(*) FROM order_issues
UNION ALL SELECT 'delivery_ratings', count(*) FROM delivery_ratings
UNION ALL SELECT 'expenses', count(*) FROM expenses
UNION ALL SELECT 'cost_per_order', count(*) FROM parcel_orders
UNION ALL SELECT 'failed_attempts_summary', count(*) FROM (
    SELECT d.delivery_id, a.failure_reason FROM deliveries d JOIN parcel_orders o ON o.order_id = d.order_id
    JOIN (SELECT DISTINCT * FROM delivery_attempts) a ON a.delivery_id = d.delivery_id
    WHERE lower(trim(d.status)) = 'failed' GROUP BY d.delivery_id, a.failure_reason)
UNION ALL SELECT 'at_risk_deliveries', count(*) FROM parcel_orders o
    WHERE lower(trim(o.status)) NOT IN ('delivered', 'returned', 'failed')
      AND ((SELECT count(DISTINCT a.attempt_id) FROM deliveries d JOIN delivery_attempts a ON a.delivery_id = d.delivery_id
            WHERE d.order_id = o.order_id) >= 2
           OR (o.is_fragile AND o.is_high_value)
           OR (o.deadline_date IS NOT NULL AND date_sub('hour', TIMESTAMP '2025-06-30 18:00:00', o.deadline_date) BETWEEN 0 AND 6))
UNION ALL SELECT 'customer_order_summary', count(*) FROM customers

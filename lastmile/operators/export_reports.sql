-- Rows written per extract (distinct rows; cost and vehicle extracts are one row per order / vehicle).
SELECT 'orders' AS extract, CAST(count(*) AS BIGINT) AS rows_written FROM (
    SELECT DISTINCT o.order_id, c.customer_name, o.recipient_name, o.recipient_phone, k.category_name, o.status,
           o.declared_value_vnd, o.weight_kg, o.is_fragile, o.is_high_value, o.order_date, o.deadline_date
    FROM parcel_orders o JOIN customers c ON c.customer_id = o.customer_id JOIN order_categories k ON k.category_id = o.category_id)
UNION ALL SELECT 'deliveries', count(*) FROM (
    SELECT DISTINCT d.delivery_id, d.driver_name, d.driver_phone, d.scheduled_date, d.status, v.license_plate,
           o.recipient_name, o.delivery_address
    FROM deliveries d JOIN parcel_orders o ON o.order_id = d.order_id JOIN vehicles v ON v.vehicle_id = d.vehicle_id)
UNION ALL SELECT 'expenses', count(*) FROM (SELECT DISTINCT * FROM expenses)
UNION ALL SELECT 'attempts', count(*) FROM (SELECT DISTINCT * FROM delivery_attempts)
UNION ALL SELECT 'cost_per_order', count(*) FROM parcel_orders
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'issues', count(*) FROM (SELECT DISTINCT * FROM order_issues)
UNION ALL SELECT 'ratings', count(*) FROM (SELECT DISTINCT * FROM delivery_ratings)

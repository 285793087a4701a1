-- Scheduled or in-progress deliveries with order, vehicle and category.
SELECT d.delivery_id, d.scheduled_date, d.driver_name, d.driver_phone, lower(trim(d.status)) AS delivery_status,
       o.order_id, o.recipient_name, o.recipient_phone, o.delivery_address, o.is_fragile, o.is_high_value,
       v.license_plate, v.vehicle_type, c.category_name
FROM deliveries d
JOIN parcel_orders o ON o.order_id = d.order_id
JOIN vehicles v ON v.vehicle_id = d.vehicle_id
JOIN order_categories c ON c.category_id = o.category_id
WHERE lower(trim(d.status)) IN ('scheduled', 'in_progress')
ORDER BY d.scheduled_date, d.delivery_id

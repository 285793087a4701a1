-- The 200 latest scheduled deliveries with order and vehicle.
SELECT CAST(row_number() OVER (ORDER BY d.scheduled_date DESC, d.delivery_id DESC) AS INTEGER) AS rank,
       d.delivery_id, d.order_id, o.recipient_name, v.license_plate, d.driver_name, d.scheduled_date, d.status
FROM deliveries d JOIN parcel_orders o ON o.order_id = d.order_id JOIN vehicles v ON v.vehicle_id = d.vehicle_id
ORDER BY rank LIMIT 200

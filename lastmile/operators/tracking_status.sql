-- Tracking state per delivery with a known order and vehicle.
SELECT d.delivery_id, d.driver_name, d.driver_phone, v.license_plate, o.recipient_name,
       substr(o.delivery_address, 1, 60) AS address_short, d.status,
       CASE lower(trim(d.status)) WHEN 'scheduled' THEN 'not_departed' WHEN 'completed' THEN 'finished'
            WHEN 'failed' THEN 'no_signal' WHEN 'returned' THEN 'no_signal' WHEN 'in_progress' THEN 'trackable'
       END AS tracking_state
FROM deliveries d JOIN parcel_orders o ON o.order_id = d.order_id JOIN vehicles v ON v.vehicle_id = d.vehicle_id

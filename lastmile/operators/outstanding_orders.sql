-- Pending or assigned orders of known customers with whole hours left at 2025-06-30 18:00:00.
SELECT o.order_id, o.order_date, o.deadline_date, lower(trim(o.status)) AS status, o.recipient_name,
       o.recipient_phone, o.delivery_address, o.is_fragile, o.is_high_value, c.customer_name,
       c.phone_number AS customer_phone,
       CAST(date_sub('hour', TIMESTAMP '2025-06-30 18:00:00', o.deadline_date) AS BIGINT) AS hours_remaining
FROM parcel_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE lower(trim(o.status)) IN ('pending', 'assigned')
ORDER BY o.deadline_date ASC NULLS FIRST, o.order_id

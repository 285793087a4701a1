-- Deliveries scheduled on 2025-06-30 with customer and recipient.
SELECT d.delivery_id, d.order_id, c.customer_name, o.recipient_name, o.delivery_address, d.driver_name, d.status
FROM deliveries d JOIN parcel_orders o ON o.order_id = d.order_id JOIN customers c ON c.customer_id = o.customer_id
WHERE d.scheduled_date = DATE '2025-06-30'
ORDER BY d.delivery_id DESC

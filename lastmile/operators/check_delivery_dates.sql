-- Deliveries scheduled before their order's calendar day.
SELECT d.delivery_id,
       CASE WHEN d.scheduled_date < CAST(o.order_date AS DATE) THEN 'scheduled_before_order_day' END AS violation
FROM deliveries d LEFT JOIN parcel_orders o ON o.order_id = d.order_id

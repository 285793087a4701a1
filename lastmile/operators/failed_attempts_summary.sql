-- Failed deliveries grouped per delivery and failure reason.
SELECT d.delivery_id, o.order_id, o.recipient_name, o.recipient_phone, o.delivery_address,
       CAST(count(a.attempt_id) AS BIGINT) AS total_attempts, max(a.attempt_number) AS last_attempt_number,
       max(a.attempt_time) AS last_attempt_time, max(a.next_attempt_scheduled) AS next_scheduled,
       a.failure_reason AS last_failure_reason
FROM deliveries d
JOIN parcel_orders o ON o.order_id = d.order_id
JOIN (SELECT DISTINCT * FROM delivery_attempts) a ON a.delivery_id = d.delivery_id
WHERE lower(trim(d.status)) = 'failed'
GROUP BY d.delivery_id, o.order_id, o.recipient_name, o.recipient_phone, o.delivery_address, a.failure_reason

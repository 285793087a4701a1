-- The 20 failed-delivery summary rows with the latest last attempt.
WITH s AS (
    SELECT d.delivery_id, o.order_id, o.recipient_name, o.recipient_phone,
           CAST(count(a.attempt_id) AS BIGINT) AS total_attempts, max(a.attempt_time) AS last_attempt_time,
           a.failure_reason AS last_failure_reason
    FROM deliveries d JOIN parcel_orders o ON o.order_id = d.order_id
    JOIN (SELECT DISTINCT * FROM delivery_attempts) a ON a.delivery_id = d.delivery_id
    WHERE lower(trim(d.status)) = 'failed'
    GROUP BY d.delivery_id, o.order_id, o.recipient_name, o.recipient_phone, a.failure_reason
)
SELECT CAST(row_number() OVER (ORDER BY last_attempt_time DESC, delivery_id, last_failure_reason) AS INTEGER) AS rank,
       delivery_id, order_id, recipient_name, recipient_phone, total_attempts, last_attempt_time, last_failure_reason
FROM s ORDER BY rank LIMIT 20

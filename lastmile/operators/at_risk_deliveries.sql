-- Open orders at risk at 2025-06-30 18:00:00, written with a correlated count per order.
SELECT o.order_id, o.recipient_name, o.recipient_phone, o.delivery_address, o.deadline_date,
       o.is_fragile, o.is_high_value, o.status AS order_status,
       CAST((SELECT count(DISTINCT a.attempt_id) FROM deliveries d JOIN delivery_attempts a ON a.delivery_id = d.delivery_id
             WHERE d.order_id = o.order_id) AS BIGINT) AS failed_attempts,
       CAST(date_sub('hour', TIMESTAMP '2025-06-30 18:00:00', o.deadline_date) AS BIGINT) AS hours_until_deadline,
       CASE WHEN (SELECT count(DISTINCT a.attempt_id) FROM deliveries d JOIN delivery_attempts a ON a.delivery_id = d.delivery_id
                  WHERE d.order_id = o.order_id) >= 2 THEN 'critical' ELSE 'high' END AS risk_level
FROM parcel_orders o
WHERE lower(trim(o.status)) NOT IN ('delivered', 'returned', 'failed')
  AND ((SELECT count(DISTINCT a.attempt_id) FROM deliveries d JOIN delivery_attempts a ON a.delivery_id = d.delivery_id
        WHERE d.order_id = o.order_id) >= 2
       OR (o.is_fragile AND o.is_high_value)
       OR (o.deadline_date IS NOT NULL
           AND date_sub('hour', TIMESTAMP '2025-06-30 18:00:00', o.deadline_date) BETWEEN 0 AND 6))
ORDER BY risk_level DESC, o.deadline_date ASC NULLS FIRST, o.order_id

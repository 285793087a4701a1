-- Five dashboard counts at 2025-06-30 18:00:00.
SELECT (SELECT CAST(count(*) AS BIGINT) FROM parcel_orders) AS total_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM parcel_orders WHERE lower(trim(status)) = 'pending') AS pending_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM deliveries WHERE scheduled_date = DATE '2025-06-30') AS deliveries_today,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM delivery_attempts)) AS failed_attempts,
       (SELECT CAST(count(*) AS BIGINT) FROM parcel_orders o
        WHERE lower(trim(o.status)) NOT IN ('delivered', 'returned', 'failed')
          AND ((SELECT count(DISTINCT a.attempt_id) FROM deliveries d JOIN delivery_attempts a
                ON a.delivery_id = d.delivery_id WHERE d.order_id = o.order_id) >= 2
               OR (o.is_fragile AND o.is_high_value)
               OR (o.deadline_date IS NOT NULL
                   AND date_sub('hour', TIMESTAMP '2025-06-30 18:00:00', o.deadline_date) BETWEEN 0 AND 6)))
           AS at_risk_orders

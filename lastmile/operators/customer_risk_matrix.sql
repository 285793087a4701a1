-- Risk matrix through the real order -> delivery -> attempt fan-out (the weights arise from the joins).
WITH rate AS (
    SELECT c.customer_id,
           CAST(CASE WHEN count(o.order_id) = 0 THEN 0 ELSE
               ((2000 * sum(CASE WHEN lower(trim(o.status)) = 'delivered' THEN 1 ELSE 0 END) + count(o.order_id))
                // (2 * count(o.order_id))) * 0.1 END AS DECIMAL(5,1)) AS success_rate
    FROM customers c LEFT JOIN parcel_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_id
), risk AS (
    SELECT r.customer_id, r.success_rate,
           CASE WHEN r.success_rate < 40 OR p >= 3 THEN 'critical' WHEN r.success_rate < 60 OR p >= 2 THEN 'high'
                WHEN r.success_rate < 80 OR p >= 1 THEN 'medium' ELSE 'low' END AS risk_level
    FROM (SELECT r.*, (SELECT count(*) FROM order_issues i JOIN parcel_orders o ON o.order_id = i.order_id
                       WHERE o.customer_id = r.customer_id AND lower(trim(i.resolution)) = 'pending') AS p
          FROM rate r) r
)
SELECT c.customer_id, c.customer_name, CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(CASE WHEN lower(trim(o.status)) = 'delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered,
       CAST(sum(CASE WHEN lower(trim(o.status)) = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       CAST(count(DISTINCT a.attempt_id) AS BIGINT) AS total_attempts,
       CAST(((CAST(coalesce(sum(coalesce(o.declared_value_vnd, 0)), 0) AS HUGEINT) + 5000) // 10000) * 0.01
            AS DECIMAL(20,2)) AS value_millions,
       k.success_rate, k.risk_level
FROM customers c
JOIN parcel_orders o ON o.customer_id = c.customer_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT * FROM delivery_attempts) a ON a.delivery_id = d.delivery_id
JOIN risk k ON k.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name, k.success_rate, k.risk_level

-- Risk label from the rounded success rate and pending issues, computed per customer.
WITH rate AS (
    SELECT c.customer_id,
           CAST(CASE WHEN count(o.order_id) = 0 THEN 0 ELSE
               ((2000 * sum(CASE WHEN lower(trim(o.status)) = 'delivered' THEN 1 ELSE 0 END) + count(o.order_id))
                // (2 * count(o.order_id))) * 0.1 END AS DECIMAL(5,1)) AS success_rate
    FROM customers c LEFT JOIN parcel_orders o ON o.customer_id = c.customer_id
    GROUP BY c.customer_id
), pend AS (
    SELECT r.customer_id,
           CAST((SELECT count(*) FROM order_issues i JOIN parcel_orders o ON o.order_id = i.order_id
                 WHERE o.customer_id = r.customer_id AND lower(trim(i.resolution)) = 'pending') AS BIGINT) AS p
    FROM rate r
)
SELECT r.customer_id, r.success_rate, p.p AS pending_issues,
       CASE WHEN r.success_rate < 40 OR p.p >= 3 THEN 'critical'
            WHEN r.success_rate < 60 OR p.p >= 2 THEN 'high'
            WHEN r.success_rate < 80 OR p.p >= 1 THEN 'medium'
            ELSE 'low' END AS risk_level
FROM rate r JOIN pend p ON p.customer_id = r.customer_id

-- Every customer column with success rate and risk level.
WITH rate AS (
    SELECT c.customer_id,
           CAST(CASE WHEN count(o.order_id) = 0 THEN 0 ELSE
               ((2000 * sum(CASE WHEN lower(trim(o.status)) = 'delivered' THEN 1 ELSE 0 END) + count(o.order_id))
                // (2 * count(o.order_id))) * 0.1 END AS DECIMAL(5,1)) AS success_rate
    FROM customers c LEFT JOIN parcel_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_id
), p AS (
    SELECT r.customer_id, r.success_rate,
           (SELECT count(*) FROM order_issues i JOIN parcel_orders o ON o.order_id = i.order_id
            WHERE o.customer_id = r.customer_id AND lower(trim(i.resolution)) = 'pending') AS pend
    FROM rate r
)
SELECT c.*, p.success_rate,
       CASE WHEN p.success_rate < 40 OR pend >= 3 THEN 'critical' WHEN p.success_rate < 60 OR pend >= 2 THEN 'high'
            WHEN p.success_rate < 80 OR pend >= 1 THEN 'medium' ELSE 'low' END AS risk_level
FROM customers c JOIN p ON p.customer_id = c.customer_id

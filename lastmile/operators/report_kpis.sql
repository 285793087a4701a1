-- Report headline figures.
SELECT (SELECT CAST(coalesce(sign(sum(t)) * ((2 * abs(CAST(sum(t) * 100 AS HUGEINT)) + count(t)) // (2 * count(t))) * 0.01, 0)
                     AS DECIMAL(14,2))
        FROM (SELECT sum(e.amount) AS t FROM deliveries d JOIN (SELECT DISTINCT * FROM expenses) e
              ON e.delivery_id = d.delivery_id WHERE lower(trim(d.status)) = 'completed' GROUP BY d.delivery_id))
           AS avg_delivery_cost,
       (SELECT CAST(count(*) AS BIGINT) FROM deliveries WHERE lower(trim(status)) = 'completed') AS completed_deliveries,
       (SELECT CAST(count(*) AS BIGINT) FROM order_issues WHERE lower(trim(resolution)) = 'pending') AS pending_issues

-- Per customer outcome counts; success % rounded half up with integer arithmetic.
SELECT c.customer_id, c.customer_name, c.phone_number, c.city,
       CAST(count(o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(CASE WHEN lower(trim(o.status)) = 'delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_count,
       CAST(sum(CASE WHEN lower(trim(o.status)) = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_count,
       CAST(sum(CASE WHEN lower(trim(o.status)) = 'returned' THEN 1 ELSE 0 END) AS BIGINT) AS returned_count,
       CAST(sum(CASE WHEN lower(trim(o.status)) IN ('pending', 'assigned', 'in_transit') THEN 1 ELSE 0 END) AS BIGINT)
           AS active_count,
       CASE WHEN count(o.order_id) = 0 THEN NULL ELSE CAST(
           ((2000 * sum(CASE WHEN lower(trim(o.status)) = 'delivered' THEN 1 ELSE 0 END) + count(o.order_id))
            // (2 * count(o.order_id))) * 0.1 AS DECIMAL(5,1)) END AS success_rate_pct,
       format('{:,}', CAST(coalesce(sum(o.declared_value_vnd), 0) AS BIGINT)) AS total_value_vnd
FROM customers c LEFT JOIN parcel_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name, c.phone_number, c.city

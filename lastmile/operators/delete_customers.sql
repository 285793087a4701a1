-- Delete requests for every customer id named anywhere: unknown, refused with its order count, or deleted.
WITH ids AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM parcel_orders)
SELECT ids.customer_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = ids.customer_id) THEN 'unknown'
            WHEN (SELECT count(*) FROM parcel_orders o WHERE o.customer_id = ids.customer_id) > 0 THEN 'refused'
            ELSE 'deleted' END AS code,
       CAST((SELECT count(*) FROM parcel_orders o WHERE o.customer_id = ids.customer_id) AS BIGINT) AS order_count,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = ids.customer_id)
                  AND (SELECT count(*) FROM parcel_orders o WHERE o.customer_id = ids.customer_id) = 0
                 THEN (SELECT count(*) FROM customer_preferences p WHERE p.customer_id = ids.customer_id) ELSE 0 END AS BIGINT)
           AS preferences_removed
FROM ids WHERE ids.customer_id IS NOT NULL

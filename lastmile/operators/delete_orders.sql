-- Delete requests for every order id named anywhere: unknown, refused with counts, or deleted.
WITH ids AS (SELECT order_id FROM parcel_orders UNION SELECT order_id FROM deliveries UNION SELECT order_id FROM order_issues)
SELECT ids.order_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM parcel_orders o WHERE o.order_id = ids.order_id) THEN 'unknown'
            WHEN (SELECT count(*) FROM deliveries d WHERE d.order_id = ids.order_id) > 0
              OR (SELECT count(*) FROM order_issues i WHERE i.order_id = ids.order_id) > 0 THEN 'refused'
            ELSE 'deleted' END AS code,
       CAST((SELECT count(*) FROM deliveries d WHERE d.order_id = ids.order_id) AS BIGINT) AS delivery_count,
       CAST((SELECT count(*) FROM order_issues i WHERE i.order_id = ids.order_id) AS BIGINT) AS issue_count
FROM ids WHERE ids.order_id IS NOT NULL

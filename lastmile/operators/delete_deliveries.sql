-- Deliveries deleted unless an expense names them, with what the delete removes or unlinks.
SELECT d.delivery_id,
       CASE WHEN EXISTS (SELECT 1 FROM expenses e WHERE e.delivery_id = d.delivery_id) THEN 'refused' ELSE 'deleted' END AS code,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM expenses e WHERE e.delivery_id = d.delivery_id) THEN 0
            ELSE (SELECT count(DISTINCT attempt_id) FROM delivery_attempts a WHERE a.delivery_id = d.delivery_id) END AS BIGINT)
           AS attempts_removed,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM expenses e WHERE e.delivery_id = d.delivery_id) THEN 0
            ELSE (SELECT count(*) FROM delivery_ratings r WHERE r.delivery_id = d.delivery_id) END AS BIGINT) AS ratings_removed,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM expenses e WHERE e.delivery_id = d.delivery_id) THEN 0
            ELSE (SELECT count(*) FROM order_issues i WHERE i.delivery_id = d.delivery_id) END AS BIGINT) AS issues_unlinked
FROM (SELECT DISTINCT delivery_id FROM deliveries) d

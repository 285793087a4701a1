-- Completion requests in request order: the first completion of a not yet completed delivery counts.
WITH r AS (SELECT DISTINCT * FROM action_requests WHERE lower(trim(kind)) = 'complete'),
j AS (
    SELECT r.request_id, r.delivery_id, d.delivery_id AS known, coalesce(lower(trim(d.status)) = 'completed', false) AS done,
           min(CASE WHEN d.delivery_id IS NOT NULL THEN r.request_id END) OVER (PARTITION BY r.delivery_id) AS first_req
    FROM r LEFT JOIN deliveries d ON d.delivery_id = r.delivery_id
)
SELECT request_id, delivery_id,
       CASE WHEN known IS NULL THEN 'not_found' WHEN NOT done AND request_id = first_req THEN 'completed'
            ELSE 'already_completed' END AS code
FROM j

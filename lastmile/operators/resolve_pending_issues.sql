-- Guarded resolution: the first valid request on a pending issue wins.
WITH r AS (SELECT DISTINCT * FROM action_requests WHERE lower(trim(kind)) = 'resolve'),
j AS (
    SELECT r.request_id, r.issue_id, i.issue_id AS known, lower(trim(r.resolution)) AS res,
           coalesce(lower(trim(i.resolution)) = 'pending', false) AS pending
    FROM r LEFT JOIN order_issues i ON i.issue_id = r.issue_id
), v AS (
    SELECT *, min(CASE WHEN known IS NOT NULL AND pending
                        AND res IN ('resend', 'refund', 'partial_refund', 'reinspect', 'dismissed')
                       THEN request_id END) OVER (PARTITION BY issue_id) AS first_ok
    FROM j
)
SELECT request_id, issue_id,
       CASE WHEN known IS NULL THEN 'unknown_issue'
            WHEN res IS NULL OR res NOT IN ('resend', 'refund', 'partial_refund', 'reinspect', 'dismissed') THEN 'invalid_resolution'
            WHEN request_id = first_ok THEN 'ok' ELSE 'not_pending' END AS code
FROM v

-- Resolution outcomes and which requests book the 50,000 refund cost.
WITH r AS (SELECT DISTINCT * FROM action_requests WHERE lower(trim(kind)) = 'resolve')
SELECT r.request_id, r.issue_id,
       CASE WHEN i.issue_id IS NOT NULL
                 AND lower(trim(r.resolution)) IN ('resend', 'refund', 'partial_refund', 'reinspect', 'dismissed', 'pending')
            THEN 'SUCCESS' ELSE 'ERROR' END AS outcome,
       coalesce(i.issue_id IS NOT NULL AND lower(trim(r.resolution)) = 'refund'
                AND lower(trim(i.severity)) IN ('high', 'critical') AND i.delivery_id IS NOT NULL, false) AS expense_booked
FROM r LEFT JOIN order_issues i ON i.issue_id = r.issue_id

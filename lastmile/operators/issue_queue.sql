-- Issues with customer and days, pending first, then critical first and newest.
SELECT i.issue_id, i.order_id, c.customer_name, i.issue_type, i.severity,
       CAST(coalesce(list_position(['low', 'medium', 'high', 'critical'], lower(trim(i.severity))), 0) AS INTEGER)
           AS severity_rank,
       i.resolution, coalesce(lower(trim(i.resolution)) = 'pending', false) AS is_pending,
       CAST(i.reported_at AS DATE) AS reported_day, CAST(i.resolved_at AS DATE) AS resolved_day
FROM order_issues i JOIN parcel_orders o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
ORDER BY is_pending DESC, severity_rank DESC, i.reported_at DESC NULLS LAST, i.issue_id DESC

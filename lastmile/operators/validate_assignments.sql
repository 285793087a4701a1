-- Each distinct assignment request judged alone against the stored tables.
WITH r AS (SELECT DISTINCT * FROM action_requests WHERE lower(trim(kind)) = 'assign')
SELECT r.request_id, r.order_id, r.vehicle_id,
       CASE WHEN o.order_id IS NULL THEN 'order_not_found'
            WHEN coalesce(lower(trim(o.status)) <> 'pending', true) THEN 'order_not_pending'
            WHEN v.vehicle_id IS NULL THEN 'vehicle_not_found'
            WHEN coalesce(lower(trim(v.availability)) <> 'available', true) THEN 'vehicle_not_available'
            WHEN coalesce(o.is_fragile, false) AND v.can_carry_fragile = false THEN 'fragile_unfit'
            WHEN v.max_value_vnd IS NOT NULL AND coalesce(o.declared_value_vnd, 0) > v.max_value_vnd THEN 'value_over_cap'
            WHEN c.category_id IS NULL
                 OR (c.allowed_vehicle_types IS NOT NULL
                     AND NOT coalesce(list_contains(c.allowed_vehicle_types, lower(trim(v.vehicle_type))), false))
                THEN 'type_not_allowed'
            WHEN r.scheduled_date < CAST(o.order_date AS DATE) THEN 'scheduled_before_order_day'
            WHEN EXISTS (SELECT 1 FROM deliveries d WHERE d.vehicle_id = r.vehicle_id AND d.scheduled_date = r.scheduled_date
                         AND lower(trim(d.status)) IN ('scheduled', 'in_progress')) THEN 'double_booking'
            ELSE 'ok' END AS code
FROM r LEFT JOIN parcel_orders o ON o.order_id = r.order_id LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
LEFT JOIN order_categories c ON c.category_id = o.category_id

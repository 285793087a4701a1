-- Assignment requests walked one at a time in request order (recursive), each taking its order and vehicle.
WITH RECURSIVE r AS (SELECT DISTINCT * FROM action_requests WHERE lower(trim(kind)) = 'assign'),
chk AS (
    SELECT r.request_id, r.order_id, r.vehicle_id,
           o.order_id IS NULL AS order_missing,
           coalesce(lower(trim(o.status)) <> 'pending', true) AS order_not_pending,
           v.vehicle_id IS NULL AS vehicle_missing,
           coalesce(lower(trim(v.availability)) <> 'available', true) AS vehicle_unavailable,
           CASE WHEN coalesce(o.is_fragile, false) AND v.can_carry_fragile = false THEN 'fragile_unfit'
                WHEN v.max_value_vnd IS NOT NULL AND coalesce(o.declared_value_vnd, 0) > v.max_value_vnd THEN 'value_over_cap'
                WHEN c.category_id IS NULL OR (c.allowed_vehicle_types IS NOT NULL
                     AND NOT coalesce(list_contains(c.allowed_vehicle_types, lower(trim(v.vehicle_type))), false))
                    THEN 'type_not_allowed'
                WHEN r.scheduled_date < CAST(o.order_date AS DATE) THEN 'scheduled_before_order_day'
                WHEN EXISTS (SELECT 1 FROM deliveries d WHERE d.vehicle_id = r.vehicle_id AND d.scheduled_date = r.scheduled_date
                             AND lower(trim(d.status)) IN ('scheduled', 'in_progress')) THEN 'double_booking'
           END AS later_rule,
           row_number() OVER (ORDER BY r.request_id) AS n
    FROM r LEFT JOIN parcel_orders o ON o.order_id = r.order_id LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
    LEFT JOIN order_categories c ON c.category_id = o.category_id
),
walk(n, request_id, code, taken_orders, taken_vehicles, accepted) AS (
    SELECT 0, NULL::BIGINT, NULL::VARCHAR, []::BIGINT[], []::BIGINT[], 0
    UNION ALL
    SELECT c.n, c.request_id, x.code,
           CASE WHEN x.code = 'ok' THEN list_append(w.taken_orders, c.order_id) ELSE w.taken_orders END,
           CASE WHEN x.code = 'ok' THEN list_append(w.taken_vehicles, c.vehicle_id) ELSE w.taken_vehicles END,
           w.accepted + CASE WHEN x.code = 'ok' THEN 1 ELSE 0 END
    FROM walk w JOIN chk c ON c.n = w.n + 1,
    LATERAL (SELECT CASE WHEN c.order_missing THEN 'order_not_found'
                         WHEN c.order_not_pending OR list_contains(w.taken_orders, c.order_id) THEN 'order_not_pending'
                         WHEN c.vehicle_missing THEN 'vehicle_not_found'
                         WHEN c.vehicle_unavailable OR list_contains(w.taken_vehicles, c.vehicle_id) THEN 'vehicle_not_available'
                         ELSE coalesce(c.later_rule, 'ok') END AS code) x
)
SELECT request_id, code,
       CAST(CASE WHEN code = 'ok' THEN (SELECT max(delivery_id) FROM deliveries) + accepted ELSE -1 END AS BIGINT) AS delivery_id
FROM walk WHERE n > 0

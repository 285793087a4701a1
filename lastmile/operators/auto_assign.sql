-- The most urgent pending order paired with the first available vehicle, judged by the assignment rules.
WITH o AS (
    SELECT o.* FROM parcel_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE lower(trim(o.status)) = 'pending' ORDER BY o.deadline_date ASC NULLS FIRST, o.order_id LIMIT 1
), v AS (
    SELECT * FROM vehicles WHERE lower(trim(availability)) = 'available'
    ORDER BY coalesce(list_position(['motorbike', 'van', 'truck', 'refrigerated_truck'], lower(trim(vehicle_type))), 5),
             vehicle_id LIMIT 1
), p AS (
    SELECT o.order_id, v.vehicle_id,
           CASE WHEN coalesce(o.is_fragile, false) AND v.can_carry_fragile = false THEN 'fragile_unfit'
                WHEN v.max_value_vnd IS NOT NULL AND coalesce(o.declared_value_vnd, 0) > v.max_value_vnd THEN 'value_over_cap'
                WHEN c.category_id IS NULL OR (c.allowed_vehicle_types IS NOT NULL
                     AND NOT coalesce(list_contains(c.allowed_vehicle_types, lower(trim(v.vehicle_type))), false))
                    THEN 'type_not_allowed'
                WHEN DATE '2025-06-30' < CAST(o.order_date AS DATE) THEN 'scheduled_before_order_day'
                WHEN EXISTS (SELECT 1 FROM deliveries d WHERE d.vehicle_id = v.vehicle_id AND d.scheduled_date = DATE '2025-06-30'
                             AND lower(trim(d.status)) IN ('scheduled', 'in_progress')) THEN 'double_booking'
                ELSE 'ok' END AS code
    FROM o, v LEFT JOIN order_categories c ON c.category_id = o.category_id
)
SELECT CAST(1 AS INTEGER) AS pair_rank, order_id, vehicle_id, code,
       CAST(CASE WHEN code = 'ok' THEN (SELECT max(delivery_id) FROM deliveries) + 1 ELSE -1 END AS BIGINT) AS delivery_id
FROM p

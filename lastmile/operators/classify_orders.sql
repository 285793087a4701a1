-- Category each order should have from its flags, with that category's terms.
WITH o AS (
    SELECT o.order_id, o.category_id AS stored,
           CASE WHEN coalesce(o.is_fragile, false) AND coalesce(o.declared_value_vnd, 0) > 5000000 THEN 'fragile_high_value'
                WHEN coalesce(o.is_fragile, false) THEN 'fragile'
                WHEN coalesce(o.declared_value_vnd, 0) > 5000000 THEN 'high_value'
                WHEN o.category_id IN (SELECT category_id FROM order_categories WHERE category_name = 'refrigerated')
                    THEN 'refrigerated'
                ELSE 'standard' END AS category_name
    FROM parcel_orders o
)
SELECT o.order_id, o.category_name, c.category_id, c.max_delivery_hours, c.surcharge_rate, c.allowed_vehicle_types,
       coalesce(c.category_id = o.stored, false) AS matches_stored
FROM o LEFT JOIN order_categories c ON c.category_name = o.category_name

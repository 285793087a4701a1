-- Orders and vehicles whose state contradicts their deliveries.
WITH d AS (SELECT *, lower(trim(status)) AS s FROM deliveries), o AS (
    SELECT order_id, lower(trim(status)) AS state,
           (SELECT min(delivery_id) FROM d WHERE d.order_id = p.order_id AND s = 'completed') AS completed,
           (SELECT min(delivery_id) FROM d WHERE d.order_id = p.order_id AND s IN ('scheduled', 'in_progress')) AS open
    FROM parcel_orders p
), c AS (
    SELECT *, CASE WHEN completed IS NOT NULL AND state IS DISTINCT FROM 'delivered' THEN 'not_marked_delivered'
                   WHEN completed IS NULL AND state = 'delivered' THEN 'never_delivered'
                   WHEN open IS NULL AND state IN ('assigned', 'in_transit') THEN 'no_open_delivery'
                   WHEN open IS NOT NULL AND state IN ('pending', 'failed', 'returned') THEN 'still_on_the_road' END AS conflict FROM o
)
SELECT 'order' AS entity, order_id AS entity_id, state, conflict,
       CASE conflict WHEN 'not_marked_delivered' THEN completed WHEN 'still_on_the_road' THEN open END AS delivery_id
FROM c WHERE conflict IS NOT NULL
UNION ALL
SELECT 'vehicle', vehicle_id, lower(trim(availability)), 'idle_in_use', NULL FROM vehicles v
WHERE lower(trim(availability)) = 'in_use'
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.vehicle_id = v.vehicle_id AND s IN ('scheduled', 'in_progress'))

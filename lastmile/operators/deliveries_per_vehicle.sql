-- Deliveries per vehicle by a correlated count.
SELECT v.vehicle_id, CAST((SELECT count(*) FROM deliveries d WHERE d.vehicle_id = v.vehicle_id) AS BIGINT)
       AS delivery_count
FROM vehicles v

-- Fleet with delivery counts, busiest first.
SELECT v.vehicle_id, v.license_plate, v.vehicle_type, v.availability,
       CAST((SELECT count(*) FROM deliveries d WHERE d.vehicle_id = v.vehicle_id) AS BIGINT) AS delivery_count
FROM vehicles v
ORDER BY delivery_count DESC, v.vehicle_id

-- The example report: deliveries of every available vehicle, busiest first.
SELECT v.vehicle_id, v.license_plate, v.vehicle_type,
       CAST((SELECT count(*) FROM deliveries d WHERE d.vehicle_id = v.vehicle_id) AS BIGINT) AS deliveries
FROM vehicles v
WHERE lower(trim(v.availability)) = 'available'
ORDER BY deliveries DESC, v.vehicle_id

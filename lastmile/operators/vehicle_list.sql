-- The fleet in declared vehicle type order.
SELECT * FROM vehicles
ORDER BY coalesce(list_position(['motorbike', 'van', 'truck', 'refrigerated_truck'], lower(trim(vehicle_type))), 5),
         vehicle_id

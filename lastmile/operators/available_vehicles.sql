-- Available vehicles in declared type order, unknown types last.
SELECT vehicle_id, vehicle_type, license_plate, max_weight_kg, max_value_vnd, can_carry_fragile
FROM vehicles
WHERE lower(trim(availability)) = 'available'
ORDER BY coalesce(list_position(['motorbike', 'van', 'truck', 'refrigerated_truck'], lower(trim(vehicle_type))), 5),
         vehicle_id

-- Column rules per distinct row: listed defaults first, then in column order not-null, enum
-- (case and trailing spaces ignored) and character length.
SELECT 'order_categories' AS table_name, category_id AS row_id,
       CASE WHEN category_id IS NULL THEN 'not_null:category_id'
            WHEN category_name IS NULL THEN 'not_null:category_name'
            WHEN length(category_name) > 50 THEN 'length:category_name'
            WHEN max_delivery_hours IS NULL THEN 'not_null:max_delivery_hours'
            WHEN requires_signature IS NULL THEN 'not_null:requires_signature'
            WHEN requires_insurance IS NULL THEN 'not_null:requires_insurance'
            WHEN surcharge_rate IS NULL THEN 'not_null:surcharge_rate'
            WHEN allowed_vehicle_types IS NULL THEN 'not_null:allowed_vehicle_types'
            WHEN allowed_vehicle_types IS NOT NULL AND len(list_filter(allowed_vehicle_types, lambda x: lower(rtrim(x)) NOT IN ('motorbike', 'van', 'truck', 'refrigerated_truck'))) > 0 THEN 'enum:allowed_vehicle_types' END AS violation
FROM (SELECT category_id, category_name, description, max_delivery_hours, requires_signature, requires_insurance, surcharge_rate, allowed_vehicle_types FROM (SELECT DISTINCT * FROM order_categories))
UNION ALL
SELECT 'customers' AS table_name, customer_id AS row_id,
       CASE WHEN customer_id IS NULL THEN 'not_null:customer_id'
            WHEN customer_name IS NULL THEN 'not_null:customer_name'
            WHEN length(customer_name) > 100 THEN 'length:customer_name'
            WHEN phone_number IS NULL THEN 'not_null:phone_number'
            WHEN length(phone_number) > 15 THEN 'length:phone_number'
            WHEN length(email) > 100 THEN 'length:email'
            WHEN address IS NULL THEN 'not_null:address'
            WHEN length(ward) > 100 THEN 'length:ward'
            WHEN length(district) > 100 THEN 'length:district'
            WHEN length(city) > 50 THEN 'length:city'
            WHEN created_at IS NULL THEN 'not_null:created_at' END AS violation
FROM (SELECT customer_id, customer_name, phone_number, email, address, ward, district, city, coalesce(created_at, TIMESTAMP '2025-06-30 18:00:00') AS created_at, notes FROM (SELECT DISTINCT * FROM customers))
UNION ALL
SELECT 'customer_preferences' AS table_name, preference_id AS row_id,
       CASE WHEN preference_id IS NULL THEN 'not_null:preference_id'
            WHEN customer_id IS NULL THEN 'not_null:customer_id'
            WHEN preferred_time_slot IS NULL THEN 'not_null:preferred_time_slot'
            WHEN preferred_time_slot IS NOT NULL AND lower(rtrim(preferred_time_slot)) NOT IN ('morning', 'afternoon', 'evening', 'anytime') THEN 'enum:preferred_time_slot'
            WHEN contact_method IS NULL THEN 'not_null:contact_method'
            WHEN contact_method IS NOT NULL AND lower(rtrim(contact_method)) NOT IN ('call', 'sms', 'email', 'any') THEN 'enum:contact_method'
            WHEN max_daily_attempts IS NULL THEN 'not_null:max_daily_attempts'
            WHEN updated_at IS NULL THEN 'not_null:updated_at' END AS violation
FROM (SELECT preference_id, customer_id, coalesce(preferred_time_slot, 'anytime') AS preferred_time_slot, blackout_start, blackout_end, coalesce(contact_method, 'any') AS contact_method, coalesce(max_daily_attempts, 3) AS max_daily_attempts, special_notes, coalesce(updated_at, TIMESTAMP '2025-06-30 18:00:00') AS updated_at FROM (SELECT DISTINCT * FROM customer_preferences))
UNION ALL
SELECT 'vehicles' AS table_name, vehicle_id AS row_id,
       CASE WHEN vehicle_id IS NULL THEN 'not_null:vehicle_id'
            WHEN vehicle_type IS NULL THEN 'not_null:vehicle_type'
            WHEN vehicle_type IS NOT NULL AND lower(rtrim(vehicle_type)) NOT IN ('motorbike', 'van', 'truck', 'refrigerated_truck') THEN 'enum:vehicle_type'
            WHEN license_plate IS NULL THEN 'not_null:license_plate'
            WHEN length(license_plate) > 20 THEN 'length:license_plate'
            WHEN availability IS NULL THEN 'not_null:availability'
            WHEN availability IS NOT NULL AND lower(rtrim(availability)) NOT IN ('available', 'in_use', 'maintenance') THEN 'enum:availability'
            WHEN max_weight_kg IS NULL THEN 'not_null:max_weight_kg'
            WHEN can_carry_fragile IS NULL THEN 'not_null:can_carry_fragile' END AS violation
FROM (SELECT vehicle_id, vehicle_type, license_plate, coalesce(availability, 'available') AS availability, max_weight_kg, max_value_vnd, can_carry_fragile, notes FROM (SELECT DISTINCT * FROM vehicles))
UNION ALL
SELECT 'parcel_orders' AS table_name, order_id AS row_id,
       CASE WHEN order_id IS NULL THEN 'not_null:order_id'
            WHEN customer_id IS NULL THEN 'not_null:customer_id'
            WHEN category_id IS NULL THEN 'not_null:category_id'
            WHEN order_date IS NULL THEN 'not_null:order_date'
            WHEN status IS NULL THEN 'not_null:status'
            WHEN status IS NOT NULL AND lower(rtrim(status)) NOT IN ('pending', 'assigned', 'in_transit', 'delivered', 'failed', 'returned') THEN 'enum:status'
            WHEN declared_value_vnd IS NULL THEN 'not_null:declared_value_vnd'
            WHEN weight_kg IS NULL THEN 'not_null:weight_kg'
            WHEN is_fragile IS NULL THEN 'not_null:is_fragile'
            WHEN is_high_value IS NULL THEN 'not_null:is_high_value'
            WHEN recipient_name IS NULL THEN 'not_null:recipient_name'
            WHEN length(recipient_name) > 100 THEN 'length:recipient_name'
            WHEN recipient_phone IS NULL THEN 'not_null:recipient_phone'
            WHEN length(recipient_phone) > 15 THEN 'length:recipient_phone'
            WHEN delivery_address IS NULL THEN 'not_null:delivery_address'
            WHEN created_at IS NULL THEN 'not_null:created_at' END AS violation
FROM (SELECT order_id, customer_id, category_id, order_date, coalesce(status, 'pending') AS status, coalesce(declared_value_vnd, 0) AS declared_value_vnd, weight_kg, is_fragile, is_high_value, recipient_name, recipient_phone, delivery_address, special_instructions, deadline_date, coalesce(created_at, TIMESTAMP '2025-06-30 18:00:00') AS created_at FROM (SELECT DISTINCT * FROM parcel_orders))
UNION ALL
SELECT 'deliveries' AS table_name, delivery_id AS row_id,
       CASE WHEN delivery_id IS NULL THEN 'not_null:delivery_id'
            WHEN order_id IS NULL THEN 'not_null:order_id'
            WHEN vehicle_id IS NULL THEN 'not_null:vehicle_id'
            WHEN driver_name IS NULL THEN 'not_null:driver_name'
            WHEN length(driver_name) > 100 THEN 'length:driver_name'
            WHEN length(driver_phone) > 15 THEN 'length:driver_phone'
            WHEN scheduled_date IS NULL THEN 'not_null:scheduled_date'
            WHEN status IS NULL THEN 'not_null:status'
            WHEN status IS NOT NULL AND lower(rtrim(status)) NOT IN ('scheduled', 'in_progress', 'completed', 'failed', 'returned') THEN 'enum:status'
            WHEN created_at IS NULL THEN 'not_null:created_at' END AS violation
FROM (SELECT delivery_id, order_id, vehicle_id, driver_name, driver_phone, scheduled_date, delivery_date, coalesce(status, 'scheduled') AS status, actual_delivery_time, notes, coalesce(created_at, TIMESTAMP '2025-06-30 18:00:00') AS created_at FROM (SELECT DISTINCT * FROM deliveries))
UNION ALL
SELECT 'delivery_attempts' AS table_name, attempt_id AS row_id,
       CASE WHEN attempt_id IS NULL THEN 'not_null:attempt_id'
            WHEN delivery_id IS NULL THEN 'not_null:delivery_id'
            WHEN attempt_number IS NULL THEN 'not_null:attempt_number'
            WHEN attempt_time IS NULL THEN 'not_null:attempt_time'
            WHEN failure_reason IS NULL THEN 'not_null:failure_reason'
            WHEN failure_reason IS NOT NULL AND lower(rtrim(failure_reason)) NOT IN ('no_answer', 'not_home', 'refused', 'wrong_address', 'damaged_on_arrival', 'other') THEN 'enum:failure_reason'
            WHEN contact_attempted IS NULL THEN 'not_null:contact_attempted' END AS violation
FROM (SELECT attempt_id, delivery_id, coalesce(attempt_number, 1) AS attempt_number, attempt_time, failure_reason, coalesce(contact_attempted, false) AS contact_attempted, notes, next_attempt_scheduled, resolved_at FROM (SELECT DISTINCT * FROM delivery_attempts))
UNION ALL
SELECT 'order_issues' AS table_name, issue_id AS row_id,
       CASE WHEN issue_id IS NULL THEN 'not_null:issue_id'
            WHEN order_id IS NULL THEN 'not_null:order_id'
            WHEN issue_type IS NULL THEN 'not_null:issue_type'
            WHEN issue_type IS NOT NULL AND lower(rtrim(issue_type)) NOT IN ('damaged', 'wrong_item', 'missing_item', 'refused_quality', 'address_mismatch', 'other') THEN 'enum:issue_type'
            WHEN reported_by IS NULL THEN 'not_null:reported_by'
            WHEN reported_by IS NOT NULL AND lower(rtrim(reported_by)) NOT IN ('driver', 'customer', 'manager') THEN 'enum:reported_by'
            WHEN severity IS NULL THEN 'not_null:severity'
            WHEN severity IS NOT NULL AND lower(rtrim(severity)) NOT IN ('low', 'medium', 'high', 'critical') THEN 'enum:severity'
            WHEN resolution IS NULL THEN 'not_null:resolution'
            WHEN resolution IS NOT NULL AND lower(rtrim(resolution)) NOT IN ('resend', 'refund', 'partial_refund', 'reinspect', 'dismissed', 'pending') THEN 'enum:resolution'
            WHEN reported_at IS NULL THEN 'not_null:reported_at' END AS violation
FROM (SELECT issue_id, order_id, delivery_id, issue_type, reported_by, coalesce(severity, 'medium') AS severity, description, coalesce(resolution, 'pending') AS resolution, resolution_notes, reported_at, resolved_at FROM (SELECT DISTINCT * FROM order_issues))
UNION ALL
SELECT 'delivery_ratings' AS table_name, rating_id AS row_id,
       CASE WHEN rating_id IS NULL THEN 'not_null:rating_id'
            WHEN delivery_id IS NULL THEN 'not_null:delivery_id'
            WHEN order_condition IS NULL THEN 'not_null:order_condition'
            WHEN driver_service IS NULL THEN 'not_null:driver_service'
            WHEN delivery_time IS NULL THEN 'not_null:delivery_time'
            WHEN rated_at IS NULL THEN 'not_null:rated_at' END AS violation
FROM (SELECT rating_id, delivery_id, coalesce(order_condition, 5) AS order_condition, coalesce(driver_service, 5) AS driver_service, coalesce(delivery_time, 5) AS delivery_time, comment, rated_at FROM (SELECT DISTINCT * FROM delivery_ratings))
UNION ALL
SELECT 'expenses' AS table_name, expense_id AS row_id,
       CASE WHEN expense_id IS NULL THEN 'not_null:expense_id'
            WHEN delivery_id IS NULL THEN 'not_null:delivery_id'
            WHEN expense_type IS NULL THEN 'not_null:expense_type'
            WHEN expense_type IS NOT NULL AND lower(rtrim(expense_type)) NOT IN ('fuel', 'toll', 'handling', 'insurance', 'failed_attempt', 'other') THEN 'enum:expense_type'
            WHEN amount IS NULL THEN 'not_null:amount'
            WHEN expense_date IS NULL THEN 'not_null:expense_date'
            WHEN created_at IS NULL THEN 'not_null:created_at' END AS violation
FROM (SELECT expense_id, delivery_id, expense_type, coalesce(amount, 0) AS amount, description, coalesce(expense_date, DATE '2025-06-30') AS expense_date, coalesce(created_at, TIMESTAMP '2025-06-30 18:00:00') AS created_at FROM (SELECT DISTINCT * FROM expenses))

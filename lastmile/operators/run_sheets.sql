-- Driver sheets of open deliveries by the day of their last date change.
WITH m AS (
    SELECT *, row_number() OVER (PARTITION BY original_delivery_id ORDER BY created_at DESC, reschedule_id DESC) AS n
    FROM (SELECT DISTINCT * FROM delivery_rescheduled)
), p AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, preference_id DESC) AS n FROM customer_preferences
), r AS (
    SELECT d.delivery_id, d.vehicle_id, coalesce(m.new_scheduled_date, d.scheduled_date) AS run_date,
           lower(trim(CASE WHEN m.n IS NULL THEN p.preferred_time_slot ELSE m.new_time_slot END)) AS slot,
           d.driver_name, d.order_id, o.recipient_name, o.recipient_phone, o.delivery_address,
           CAST(coalesce((SELECT max(attempt_number) FROM delivery_attempts a WHERE a.delivery_id = d.delivery_id), 0) + 1 AS INTEGER) AS next_attempt
    FROM deliveries d LEFT JOIN m ON m.original_delivery_id = d.delivery_id AND m.n = 1
    LEFT JOIN parcel_orders o ON o.order_id = d.order_id LEFT JOIN p ON p.customer_id = o.customer_id AND p.n = 1
    WHERE lower(trim(d.status)) IN ('scheduled', 'in_progress')
), s AS (
    SELECT *, coalesce(list_position(['morning', 'afternoon', 'evening', 'anytime'], slot), 4) AS k FROM r
)
SELECT delivery_id, vehicle_id, run_date,
       CAST(row_number() OVER (PARTITION BY vehicle_id, run_date ORDER BY k, delivery_id) AS INTEGER) AS stop,
       ['morning', 'afternoon', 'evening', 'anytime'][k] AS time_slot, driver_name, order_id, recipient_name, recipient_phone, delivery_address,
       next_attempt, count(*) OVER (PARTITION BY vehicle_id, run_date) > 1 AS clash, run_date < DATE '2025-06-30' AS overdue
FROM s

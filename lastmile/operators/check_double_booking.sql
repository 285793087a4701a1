-- Deliveries after the first open delivery of their vehicle and day, found by a correlated min.
SELECT d.delivery_id, d.vehicle_id, d.scheduled_date,
       CASE WHEN d.delivery_id > f.first_open THEN 'double_booking' END AS violation,
       CASE WHEN d.delivery_id > f.first_open THEN f.first_open END AS blocking_delivery_id
FROM deliveries d
LEFT JOIN (SELECT vehicle_id, scheduled_date, min(delivery_id) AS first_open FROM deliveries
           WHERE lower(trim(status)) IN ('scheduled', 'in_progress')
           GROUP BY vehicle_id, scheduled_date) f
  ON f.vehicle_id = d.vehicle_id AND f.scheduled_date = d.scheduled_date

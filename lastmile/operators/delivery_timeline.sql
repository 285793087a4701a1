-- Event blocks per delivery with a known vehicle: assignment, failed attempts and date changes by time, status.
WITH d AS (SELECT d.* FROM deliveries d JOIN vehicles v ON v.vehicle_id = d.vehicle_id),
ev AS (
    SELECT delivery_id, 1 AS block, 'assigned' AS event, CAST(NULL AS TIMESTAMP) AS event_time,
           scheduled_date AS event_day, CAST(NULL AS VARCHAR) AS detail, delivery_id AS src FROM d
    UNION ALL
    SELECT a.delivery_id, 2, 'failed_attempt', a.attempt_time, CAST(a.attempt_time AS DATE), a.failure_reason, a.attempt_id
    FROM (SELECT DISTINCT * FROM delivery_attempts) a WHERE a.delivery_id IN (SELECT delivery_id FROM d)
    UNION ALL
    SELECT r.original_delivery_id, 3, 'rescheduled', r.created_at, r.new_scheduled_date, r.reason, r.reschedule_id
    FROM (SELECT DISTINCT * FROM delivery_rescheduled) r WHERE r.original_delivery_id IN (SELECT delivery_id FROM d)
    UNION ALL
    SELECT delivery_id, 4, 'status', NULL, NULL, upper(status), delivery_id FROM d
)
SELECT delivery_id, CAST(row_number() OVER (PARTITION BY delivery_id ORDER BY block, event_time NULLS FIRST, src) AS INTEGER)
           AS seq,
       block, event, event_time, event_day, detail
FROM ev
ORDER BY delivery_id, seq

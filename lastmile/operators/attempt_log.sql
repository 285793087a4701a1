-- The 30 newest distinct failed attempts.
SELECT CAST(row_number() OVER (ORDER BY attempt_time DESC, attempt_id DESC) AS INTEGER) AS rank,
       attempt_id, delivery_id, attempt_number, attempt_time, failure_reason, contact_attempted, next_attempt_scheduled
FROM (SELECT DISTINCT * FROM delivery_attempts)
ORDER BY rank LIMIT 30

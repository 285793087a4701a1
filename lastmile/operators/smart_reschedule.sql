-- Failed-attempt requests: attempt numbers continue per delivery, then escalate / give up / retry.
WITH r AS (SELECT DISTINCT * FROM action_requests WHERE lower(trim(kind)) = 'fail'),
j AS (
    SELECT r.request_id, r.delivery_id, lower(trim(r.failure_reason)) AS reason, d.delivery_id AS known, d.order_id,
           (SELECT max(a.attempt_number) FROM delivery_attempts a WHERE a.delivery_id = r.delivery_id) AS mx
    FROM r LEFT JOIN deliveries d ON d.delivery_id = r.delivery_id
), v AS (
    SELECT *, known IS NOT NULL
              AND coalesce(reason IN ('no_answer', 'not_home', 'refused', 'wrong_address', 'damaged_on_arrival', 'other'),
                           false) AS ok
    FROM j
), n AS (
    SELECT *, CASE WHEN ok THEN CAST(coalesce(mx, 0) + row_number() OVER (PARTITION BY delivery_id, ok ORDER BY request_id)
                                     AS INTEGER) END AS attempt_number,
           (SELECT p.preferred_time_slot FROM customer_preferences p JOIN parcel_orders o ON o.customer_id = p.customer_id
            WHERE o.order_id = j.order_id ORDER BY p.updated_at DESC, p.preference_id DESC LIMIT 1) AS slot
    FROM v j
), o AS (
    SELECT *, CASE WHEN NOT ok THEN 'ERROR' WHEN reason IN ('refused', 'damaged_on_arrival') THEN 'ESCALATED'
                   WHEN attempt_number >= 3 THEN 'RETURNED' ELSE 'RESCHEDULED' END AS outcome
    FROM n
)
SELECT request_id, delivery_id, attempt_number, outcome,
       CASE WHEN outcome = 'RESCHEDULED' THEN TIMESTAMP '2025-07-01 00:00:00' + to_hours(
           CASE lower(trim(coalesce(slot, 'anytime'))) WHEN 'morning' THEN 8 WHEN 'afternoon' THEN 13
                WHEN 'evening' THEN 17 ELSE 9 END) END AS next_attempt
FROM o

-- Preference saves of existing customers applied in time order; updated_at moves only on a change.
WITH s AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.customer_id ORDER BY p.updated_at, p.preference_id) AS k
    FROM customer_preferences p WHERE p.customer_id IN (SELECT customer_id FROM customers)
), c AS (
    SELECT s.*, s.k > 1 AND (
        prev.preferred_time_slot IS DISTINCT FROM s.preferred_time_slot OR prev.blackout_start IS DISTINCT FROM s.blackout_start
        OR prev.blackout_end IS DISTINCT FROM s.blackout_end OR prev.contact_method IS DISTINCT FROM s.contact_method
        OR prev.max_daily_attempts IS DISTINCT FROM s.max_daily_attempts OR prev.special_notes IS DISTINCT FROM s.special_notes
    ) AS changed
    FROM s LEFT JOIN s prev ON prev.customer_id = s.customer_id AND prev.k = s.k - 1
)
SELECT f.customer_id, f.preference_id, l.preferred_time_slot, l.blackout_start, l.blackout_end, l.contact_method,
       l.max_daily_attempts, l.special_notes,
       coalesce((SELECT x.updated_at FROM c x WHERE x.customer_id = f.customer_id AND x.changed ORDER BY x.k DESC LIMIT 1),
                f.updated_at) AS updated_at
FROM c f JOIN c l ON l.customer_id = f.customer_id
    AND l.k = (SELECT max(k) FROM c m WHERE m.customer_id = f.customer_id)
WHERE f.k = 1

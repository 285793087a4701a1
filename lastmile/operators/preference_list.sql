-- The 100 most recently updated preferences.
SELECT CAST(row_number() OVER (ORDER BY p.updated_at DESC, p.preference_id DESC) AS INTEGER) AS rank,
       p.preference_id, p.customer_id, c.customer_name, p.preferred_time_slot, p.contact_method,
       p.max_daily_attempts, p.updated_at
FROM customer_preferences p JOIN customers c ON c.customer_id = p.customer_id
ORDER BY rank LIMIT 100

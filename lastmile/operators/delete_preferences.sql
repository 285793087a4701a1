-- Preference rows removed per customer.
SELECT c.customer_id, CAST((SELECT count(*) FROM customer_preferences p WHERE p.customer_id = c.customer_id) AS BIGINT)
           AS rows_removed
FROM (SELECT DISTINCT customer_id FROM customers) c

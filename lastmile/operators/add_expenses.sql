-- Expense rows as add requests: known delivery and non-negative amount (NULL as 0).
SELECT e.expense_id,
       CASE WHEN d.delivery_id IS NULL THEN 'unknown_delivery' WHEN coalesce(e.amount, 0) < 0 THEN 'negative_amount'
            ELSE 'added' END AS code,
       CAST(coalesce(e.amount, 0) AS DECIMAL(12,2)) AS amount,
       CASE WHEN e.description IS NULL OR length(trim(e.description)) = 0 THEN NULL ELSE e.description END AS description
FROM (SELECT DISTINCT * FROM expenses) e LEFT JOIN deliveries d ON d.delivery_id = e.delivery_id

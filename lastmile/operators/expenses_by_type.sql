-- Count, sum and half-up mean per normalised expense type over distinct rows.
SELECT lower(trim(expense_type)) AS expense_type, CAST(count(*) AS BIGINT) AS expense_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(amount))
            // (2 * count(amount))) * 0.01 AS DECIMAL(16,2)) AS avg_amount
FROM (SELECT DISTINCT * FROM expenses)
GROUP BY lower(trim(expense_type))

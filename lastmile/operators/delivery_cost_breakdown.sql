-- Per delivery: expense total and the ordered ' | '-joined breakdown line.
WITH e AS (SELECT DISTINCT * FROM expenses)
SELECT d.delivery_id,
       CAST(coalesce((SELECT sum(amount) FROM e WHERE e.delivery_id = d.delivery_id), 0) AS DECIMAL(14,2)) AS total,
       (SELECT string_agg(coalesce(e.expense_type, '') || ': ' || coalesce(format('{:,}', CAST(round(e.amount, 0) AS HUGEINT)), '')
                          || ' VND', ' | '
                          ORDER BY coalesce(list_position(['fuel', 'toll', 'handling', 'insurance', 'failed_attempt', 'other'],
                                                          lower(trim(e.expense_type))), 7), e.expense_id)
        FROM e WHERE e.delivery_id = d.delivery_id) AS breakdown
FROM deliveries d

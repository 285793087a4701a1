-- The 200 most recent distinct expense lines with their order's recipient.
SELECT CAST(row_number() OVER (ORDER BY e.expense_date DESC NULLS LAST, e.expense_id DESC) AS INTEGER) AS rank,
       e.expense_id, e.delivery_id, o.recipient_name, e.expense_type,
       format('{:,}', CAST(round(e.amount, 0) AS HUGEINT)) AS amount_text, e.description, e.expense_date
FROM (SELECT DISTINCT * FROM expenses) e
JOIN deliveries d ON d.delivery_id = e.delivery_id JOIN parcel_orders o ON o.order_id = d.order_id
ORDER BY rank LIMIT 200

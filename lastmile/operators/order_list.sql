-- The 200 newest orders with customer, category, grouped value and deadline day.
SELECT CAST(row_number() OVER (ORDER BY o.order_date DESC, o.order_id DESC) AS INTEGER) AS rank,
       o.order_id, c.customer_name, k.category_name, o.status, o.recipient_name,
       format('{:,}', coalesce(o.declared_value_vnd, 0)) AS value_text, CAST(o.deadline_date AS DATE) AS deadline_day
FROM parcel_orders o JOIN customers c ON c.customer_id = o.customer_id
JOIN order_categories k ON k.category_id = o.category_id
ORDER BY rank LIMIT 200

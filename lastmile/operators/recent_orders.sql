-- The 30 newest orders with customer name, grouped value and order day.
SELECT CAST(row_number() OVER (ORDER BY o.order_date DESC, o.order_id DESC) AS INTEGER) AS rank,
       o.order_id, c.customer_name, o.recipient_name, o.status,
       format('{:,}', coalesce(o.declared_value_vnd, 0)) AS value_text, CAST(o.order_date AS DATE) AS order_day
FROM parcel_orders o JOIN customers c ON c.customer_id = o.customer_id
ORDER BY rank LIMIT 30

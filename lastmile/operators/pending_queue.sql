-- The first 30 pending orders by deadline, undated first.
SELECT CAST(row_number() OVER (ORDER BY o.deadline_date ASC NULLS FIRST, o.order_id) AS INTEGER) AS rank,
       o.order_id, c.customer_name, o.recipient_name, o.deadline_date,
       CAST(date_sub('hour', TIMESTAMP '2025-06-30 18:00:00', o.deadline_date) AS BIGINT) AS hours_remaining,
       o.is_fragile, o.is_high_value
FROM parcel_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE lower(trim(o.status)) = 'pending'
ORDER BY rank LIMIT 30

-- Order-history rows per customer and stored status, through the real fan-out.
SELECT o.customer_id, o.status AS order_status, CAST(count(*) AS BIGINT) AS row_count
FROM parcel_orders o
JOIN order_categories c ON c.category_id = o.category_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
GROUP BY o.customer_id, o.status

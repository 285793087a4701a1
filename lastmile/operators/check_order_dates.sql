-- Orders whose deadline is at or before the order date.
SELECT order_id, CASE WHEN deadline_date <= order_date THEN 'deadline_not_after_order' END AS violation
FROM parcel_orders

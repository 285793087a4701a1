-- Orphans on every foreign key.
SELECT DISTINCT 'customer_preferences' AS child_table, preference_id AS row_id, 'customer_id' AS fk_column, customer_id AS missing_id
FROM customer_preferences WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT DISTINCT 'parcel_orders', order_id, 'customer_id', customer_id FROM parcel_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT DISTINCT 'parcel_orders', order_id, 'category_id', category_id FROM parcel_orders
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM order_categories)
UNION ALL SELECT DISTINCT 'deliveries', delivery_id, 'order_id', order_id FROM deliveries
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM parcel_orders)
UNION ALL SELECT DISTINCT 'deliveries', delivery_id, 'vehicle_id', vehicle_id FROM deliveries
WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
UNION ALL SELECT DISTINCT 'delivery_attempts', attempt_id, 'delivery_id', delivery_id FROM delivery_attempts
WHERE delivery_id IS NOT NULL AND delivery_id NOT IN (SELECT delivery_id FROM deliveries)
UNION ALL SELECT DISTINCT 'order_issues', issue_id, 'order_id', order_id FROM order_issues
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM parcel_orders)
UNION ALL SELECT DISTINCT 'order_issues', issue_id, 'delivery_id', delivery_id FROM order_issues
WHERE delivery_id IS NOT NULL AND delivery_id NOT IN (SELECT delivery_id FROM deliveries)
UNION ALL SELECT DISTINCT 'delivery_ratings', rating_id, 'delivery_id', delivery_id FROM delivery_ratings
WHERE delivery_id IS NOT NULL AND delivery_id NOT IN (SELECT delivery_id FROM deliveries)
UNION ALL SELECT DISTINCT 'expenses', expense_id, 'delivery_id', delivery_id FROM expenses
WHERE delivery_id IS NOT NULL AND delivery_id NOT IN (SELECT delivery_id FROM deliveries)

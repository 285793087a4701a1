-- Every invoice as four field/value rows keyed by order; a missing name shows as ''.
WITH exp AS (
    SELECT d.order_id, sum(coalesce(e.amount, 0)) AS s
    FROM deliveries d JOIN (SELECT DISTINCT * FROM expenses) e ON e.delivery_id = d.delivery_id GROUP BY d.order_id
), inv AS (
    SELECT o.order_id, 'INV-' || lpad(CAST(o.order_id AS VARCHAR), CAST(greatest(5, length(CAST(o.order_id AS VARCHAR))) AS INTEGER), '0')
               AS invoice_number,
           DATE '2025-06-30' AS issue_date, c.customer_name, c.phone_number AS customer_phone, o.recipient_name,
           o.recipient_phone, coalesce(substr(o.delivery_address, 1, 55), '') AS address_short, k.category_name,
           CAST(coalesce(o.declared_value_vnd, 0) AS BIGINT) AS declared_value, k.surcharge_rate,
           CAST(CAST(coalesce(o.declared_value_vnd, 0) AS DECIMAL(20,0)) * k.surcharge_rate * 0.01 AS DECIMAL(24,4))
               AS surcharge,
           CAST(coalesce(x.s, 0) AS DECIMAL(22,2)) AS expense_total
    FROM parcel_orders o JOIN customers c ON c.customer_id = o.customer_id
    JOIN order_categories k ON k.category_id = o.category_id LEFT JOIN exp x ON x.order_id = o.order_id
), tot AS (
    SELECT *, CAST(surcharge + expense_total AS DECIMAL(25,4)) AS total,
           format('{:,}', CAST(round_even(surcharge + expense_total, 0) AS HUGEINT)) || ' VND' AS total_text
    FROM inv
)
SELECT order_id, CAST(f.field_order AS INTEGER) AS field_order, f.field, f.value
FROM tot, LATERAL (VALUES (1, 'invoice_number', invoice_number), (2, 'customer', coalesce(customer_name, '')),
                          (3, 'recipient', coalesce(recipient_name, '')), (4, 'total', total_text)) f(field_order, field, value)

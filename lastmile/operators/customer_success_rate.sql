-- 100 x delivered / all orders per customer, half up to one decimal; 0.0 without orders.
SELECT c.customer_id,
       CAST(CASE WHEN count(o.order_id) = 0 THEN 0 ELSE
           ((2000 * sum(CASE WHEN lower(trim(o.status)) = 'delivered' THEN 1 ELSE 0 END) + count(o.order_id))
            // (2 * count(o.order_id))) * 0.1 END AS DECIMAL(5,1)) AS success_rate
FROM customers c LEFT JOIN parcel_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id

-- Exact means, half up to two decimals, over ratings with three valid scores.
WITH r AS (
    SELECT order_condition AS a, driver_service AS b, delivery_time AS c,
           ((200 * (order_condition + driver_service + delivery_time) + 3) // 6) AS avg_cents
    FROM delivery_ratings
    WHERE order_condition BETWEEN 1 AND 5 AND driver_service BETWEEN 1 AND 5 AND delivery_time BETWEEN 1 AND 5
)
SELECT CASE WHEN count(*) > 0 THEN CAST(((200 * sum(a) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) END
           AS avg_order_condition,
       CASE WHEN count(*) > 0 THEN CAST(((200 * sum(b) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) END
           AS avg_driver_service,
       CASE WHEN count(*) > 0 THEN CAST(((200 * sum(c) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) END
           AS avg_delivery_time,
       CASE WHEN count(*) > 0 THEN CAST(((2 * sum(avg_cents) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(5,2)) END
           AS avg_average_score,
       CAST(count(*) AS BIGINT) AS rating_count
FROM r

-- Rating scores checked (NULL as 5) and averaged half up to two decimals.
WITH r AS (
    SELECT rating_id, delivery_id, coalesce(order_condition, 5) AS a, coalesce(driver_service, 5) AS b,
           coalesce(delivery_time, 5) AS c FROM delivery_ratings
)
SELECT rating_id, delivery_id,
       CASE WHEN a BETWEEN 1 AND 5 AND b BETWEEN 1 AND 5 AND c BETWEEN 1 AND 5
            THEN CAST(((200 * (a + b + c) + 3) // 6) * 0.01 AS DECIMAL(3,2)) END AS average_score,
       CASE WHEN NOT (a BETWEEN 1 AND 5 AND b BETWEEN 1 AND 5 AND c BETWEEN 1 AND 5) THEN 'score_out_of_range' END
           AS violation
FROM r

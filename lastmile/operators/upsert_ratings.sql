-- Final rating per delivery from accepted saves in rating id order.
WITH s AS (
    SELECT r.rating_id, r.delivery_id, coalesce(r.order_condition, 5) AS a, coalesce(r.driver_service, 5) AS b,
           coalesce(r.delivery_time, 5) AS c, r.comment, r.rated_at
    FROM delivery_ratings r JOIN deliveries d ON d.delivery_id = r.delivery_id
), ok AS (SELECT * FROM s WHERE a BETWEEN 1 AND 5 AND b BETWEEN 1 AND 5 AND c BETWEEN 1 AND 5),
f AS (SELECT delivery_id, min(rating_id) AS first_id, max(rating_id) AS last_id FROM ok GROUP BY delivery_id)
SELECT f.delivery_id, f.first_id AS rating_id, CAST(l.a AS INTEGER) AS order_condition, CAST(l.b AS INTEGER) AS driver_service,
       CAST(l.c AS INTEGER) AS delivery_time, CAST(((200 * (l.a + l.b + l.c) + 3) // 6) * 0.01 AS DECIMAL(3,2)) AS average_score,
       l.comment, fr.rated_at
FROM f JOIN ok l ON l.rating_id = f.last_id JOIN ok fr ON fr.rating_id = f.first_id

-- Stretches on the at-risk list up to 2025-06-30 18:00:00: every reason is an interval, and intervals that meet are merged.
WITH open_orders AS (
  SELECT * FROM parcel_orders
  WHERE coalesce(lower(trim(status)) NOT IN ('delivered', 'returned', 'failed'), TRUE) AND order_date <= TIMESTAMP '2025-06-30 18:00:00'
), second_attempts AS (
  SELECT order_id, attempt_time AS second FROM (
    SELECT order_id, attempt_time, row_number() OVER (PARTITION BY order_id ORDER BY attempt_time, attempt_id) AS nth
    FROM (SELECT DISTINCT d.order_id, a.attempt_id, a.attempt_time FROM deliveries d JOIN delivery_attempts a USING (delivery_id)))
  WHERE nth = 2 AND attempt_time <= TIMESTAMP '2025-06-30 18:00:00'
), reasons AS (
  SELECT order_id, order_date AS s, TIMESTAMP '9999-01-01' AS e FROM open_orders WHERE is_fragile AND is_high_value
  UNION ALL
  SELECT order_id, greatest(order_date, second), TIMESTAMP '9999-01-01' FROM open_orders JOIN second_attempts USING (order_id)
  UNION ALL
  SELECT order_id, greatest(order_date, deadline_date - INTERVAL 7 HOUR), deadline_date + INTERVAL 1 HOUR FROM open_orders
  WHERE order_date < deadline_date + INTERVAL 1 HOUR AND deadline_date - INTERVAL 7 HOUR < TIMESTAMP '2025-06-30 18:00:00'
), marked AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY order_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS fresh
  FROM reasons
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY order_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS stretch FROM marked
), stretches AS (
  SELECT order_id, min(s) AS joined_at, CASE WHEN max(e) <= TIMESTAMP '2025-06-30 18:00:00' THEN max(e) END AS left_at
  FROM numbered GROUP BY order_id, stretch
)
SELECT order_id, joined_at, left_at,
       CASE WHEN second <= coalesce(left_at, TIMESTAMP '2025-06-30 18:00:00') THEN 'critical' ELSE 'high' END AS risk_level
FROM stretches LEFT JOIN second_attempts USING (order_id)

-- Order forms: required fields, end-of-day deadline after 2025-06-30 18:00:00, new ids in form order.
WITH f AS (
    SELECT o.*, CAST(coalesce(CAST(deadline_date AS DATE), DATE '2025-07-02') AS TIMESTAMP) + INTERVAL 86399 SECOND AS dl,
           coalesce(is_high_value, false) OR coalesce(declared_value_vnd, 0) > 5000000 AS hv
    FROM parcel_orders o
), c AS (
    SELECT *, CASE WHEN coalesce(length(trim(recipient_name)), 0) = 0 OR coalesce(length(trim(recipient_phone)), 0) = 0
                        OR coalesce(length(trim(delivery_address)), 0) = 0 THEN 'missing_field'
                   WHEN dl <= TIMESTAMP '2025-06-30 18:00:00' THEN 'deadline_not_after_order' ELSE 'created' END AS code
    FROM f
)
SELECT order_id AS source_order_id, code,
       CASE WHEN code = 'created' THEN (SELECT max(order_id) FROM parcel_orders)
            + row_number() OVER (PARTITION BY code = 'created' ORDER BY order_id) END AS new_order_id,
       dl AS deadline_date, hv AS is_high_value
FROM c

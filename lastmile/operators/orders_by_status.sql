-- Order count and grouped value per normalised status.
SELECT lower(trim(status)) AS status, CAST(count(*) AS BIGINT) AS order_count,
       format('{:,}', CAST(coalesce(sum(declared_value_vnd), 0) AS BIGINT)) AS total_value_text
FROM parcel_orders GROUP BY lower(trim(status))

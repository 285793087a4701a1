-- High-value flag as raised on insert.
SELECT order_id, (coalesce(is_high_value, false) OR coalesce(declared_value_vnd, 0) > 5000000) AS is_high_value,
       ((coalesce(is_high_value, false) OR coalesce(declared_value_vnd, 0) > 5000000) <> coalesce(is_high_value, false))
           AS changed
FROM parcel_orders

-- Rows losing a primary or unique key to the lowest id (then the earliest copy in file order);
-- exact copies are one row and text keys compare folded.
SELECT 'order_categories' AS table_name, row_id, 'category_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT category_id AS row_id, pos, category_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM order_categories) GROUP BY ALL
        ) WHERE category_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'order_categories' AS table_name, row_id, 'category_name' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT category_id AS row_id, pos, lower(strip_accents(rtrim(category_name))) AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM order_categories) GROUP BY ALL
        ) WHERE category_name IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'customers' AS table_name, row_id, 'customer_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT customer_id AS row_id, pos, customer_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM customers) GROUP BY ALL
        ) WHERE customer_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'customer_preferences' AS table_name, row_id, 'preference_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT preference_id AS row_id, pos, preference_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM customer_preferences) GROUP BY ALL
        ) WHERE preference_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'customer_preferences' AS table_name, row_id, 'customer_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT preference_id AS row_id, pos, customer_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM customer_preferences) GROUP BY ALL
        ) WHERE customer_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'vehicles' AS table_name, row_id, 'vehicle_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT vehicle_id AS row_id, pos, vehicle_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM vehicles) GROUP BY ALL
        ) WHERE vehicle_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'vehicles' AS table_name, row_id, 'license_plate' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT vehicle_id AS row_id, pos, lower(strip_accents(rtrim(license_plate))) AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM vehicles) GROUP BY ALL
        ) WHERE license_plate IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'parcel_orders' AS table_name, row_id, 'order_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT order_id AS row_id, pos, order_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM parcel_orders) GROUP BY ALL
        ) WHERE order_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'deliveries' AS table_name, row_id, 'delivery_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT delivery_id AS row_id, pos, delivery_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM deliveries) GROUP BY ALL
        ) WHERE delivery_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'delivery_attempts' AS table_name, row_id, 'attempt_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT attempt_id AS row_id, pos, attempt_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM delivery_attempts) GROUP BY ALL
        ) WHERE attempt_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'delivery_attempts' AS table_name, row_id, 'delivery_id+attempt_number' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT attempt_id AS row_id, pos, delivery_id AS k0, attempt_number AS k1 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM delivery_attempts) GROUP BY ALL
        ) WHERE delivery_id IS NOT NULL AND attempt_number IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0, k1 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'order_issues' AS table_name, row_id, 'issue_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT issue_id AS row_id, pos, issue_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM order_issues) GROUP BY ALL
        ) WHERE issue_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'delivery_ratings' AS table_name, row_id, 'rating_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT rating_id AS row_id, pos, rating_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM delivery_ratings) GROUP BY ALL
        ) WHERE rating_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'delivery_ratings' AS table_name, row_id, 'delivery_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT rating_id AS row_id, pos, delivery_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM delivery_ratings) GROUP BY ALL
        ) WHERE delivery_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1
UNION ALL
SELECT 'expenses' AS table_name, row_id, 'expense_id' AS key_name, kept_row_id FROM (
    SELECT row_id, first_value(row_id) OVER w AS kept_row_id, row_number() OVER w AS n FROM (
        SELECT expense_id AS row_id, pos, expense_id AS k0 FROM (
            SELECT * EXCLUDE (pos), min(pos) AS pos FROM (SELECT *, row_number() OVER () AS pos FROM expenses) GROUP BY ALL
        ) WHERE expense_id IS NOT NULL
    ) WINDOW w AS (PARTITION BY k0 ORDER BY row_id, pos)
) WHERE n > 1

-- Lines per level over every parsed line, RAW included.
SELECT level, CAST(count(*) AS BIGINT) AS line_count FROM (
WITH l AS (SELECT file_name, line_number, regexp_replace(line, '\s+$', '') AS s FROM audit_log),
k AS (SELECT *, regexp_matches(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+\|\s+(\w+)\s+\|\s+([^|]+)\s+\|\s+([^|]+)\s+\|\s+(.+)$') AS m
      FROM l WHERE length(s) > 0)
SELECT file_name, line_number,
       CASE WHEN m THEN TRY_CAST(regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) END AS log_time,
       CASE WHEN m THEN regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+\|\s+(\w+)\s+\|\s+([^|]+)\s+\|\s+([^|]+)\s+\|\s+(.+)$', 2)
            ELSE 'RAW' END AS level,
       CASE WHEN m THEN trim(regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+\|\s+(\w+)\s+\|\s+([^|]+)\s+\|\s+([^|]+)\s+\|\s+(.+)$', 3)) END
           AS logger,
       CASE WHEN m THEN trim(regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+\|\s+(\w+)\s+\|\s+([^|]+)\s+\|\s+([^|]+)\s+\|\s+(.+)$', 4)) END
           AS location,
       CASE WHEN m THEN regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+\|\s+(\w+)\s+\|\s+([^|]+)\s+\|\s+([^|]+)\s+\|\s+(.+)$', 5)
            ELSE s END AS message
FROM k
) p GROUP BY level

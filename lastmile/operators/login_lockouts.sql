-- Login lockout replay walked attempt by attempt per username (recursive), state in columns.
WITH RECURSIVE l AS (
    SELECT file_name, line_number, line, regexp_replace(line, '\s+$', '') AS s FROM audit_log
), p AS (
    SELECT file_name, line_number, line, TRY_CAST(regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+\|\s+(\w+)\s+\|\s+([^|]+)\s+\|\s+([^|]+)\s+\|\s+(.+)$', 1) AS TIMESTAMP) AS t,
           regexp_extract(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+\|\s+(\w+)\s+\|\s+([^|]+)\s+\|\s+([^|]+)\s+\|\s+(.+)$', 5) AS message
    FROM l WHERE length(s) > 0 AND regexp_matches(s, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s+\|\s+(\w+)\s+\|\s+([^|]+)\s+\|\s+([^|]+)\s+\|\s+(.+)$')
), a AS (
    SELECT p.*, trim(regexp_extract(message, 'user=(.*?)(?: \||$)', 1)) AS username,
           CASE WHEN message LIKE 'LOGIN_OK%' THEN 'ok'
                WHEN message LIKE 'LOGIN_FAIL%' AND regexp_extract(message, 'reason=([^ |]*)', 1) IN ('wrong_password', 'not_found')
                    THEN 'counted'
                ELSE 'uncounted' END AS kind,
           regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
           CASE WHEN regexp_extract(file_name, '\.(\d+)$', 1) = '' THEN 0
                ELSE CAST(regexp_extract(file_name, '\.(\d+)$', 1) AS BIGINT) END AS rotation
    FROM p
    WHERE message LIKE 'LOGIN_OK%' OR message LIKE 'LOGIN_FAIL%' OR message LIKE 'LOGIN_DB_ERROR%'
), d AS (
    SELECT a.* FROM a LEFT JOIN audit_log prev ON prev.file_name = a.file_name AND prev.line_number = a.line_number - 1
    WHERE prev.line IS NULL OR prev.line <> a.line
), o AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY folder, rotation DESC, line_number) AS k FROM d
), walk(username, k, file_name, line_number, t, outcome, tries_left, minutes_left, fails, locked_at, last_t) AS (
    SELECT DISTINCT username, CAST(0 AS BIGINT), NULL::VARCHAR, NULL::BIGINT, NULL::TIMESTAMP, NULL::VARCHAR,
           NULL::INTEGER, NULL::INTEGER, 0, NULL::TIMESTAMP, NULL::TIMESTAMP FROM o
    UNION ALL
    SELECT o.username, o.k, o.file_name, o.line_number, o.t, s.outcome, s.tries_left, s.minutes_left,
           s.fails, s.locked_at, s.last_t
    FROM walk w JOIN o ON o.username = w.username AND o.k = w.k + 1,
    LATERAL (
        SELECT
            CASE WHEN late THEN 'late' WHEN locked THEN 'blocked' WHEN o.kind = 'ok' THEN 'ok'
                 WHEN o.kind = 'counted' AND f0 + 1 >= 5 THEN 'locked' ELSE 'failed' END AS outcome,
            CASE WHEN NOT late AND NOT locked AND o.kind = 'counted' AND f0 + 1 < 5 THEN CAST(5 - (f0 + 1) AS INTEGER) END
                AS tries_left,
            CASE WHEN NOT late AND locked
                 THEN CAST(floor((epoch(w.locked_at + INTERVAL 15 MINUTE) - epoch(o.t)) / 60) + 1 AS INTEGER) END AS minutes_left,
            CASE WHEN late OR locked THEN w.fails WHEN o.kind = 'ok' THEN 0 WHEN o.kind = 'counted' THEN f0 + 1 ELSE f0 END
                AS fails,
            CASE WHEN late OR locked THEN w.locked_at WHEN o.kind = 'counted' AND f0 + 1 >= 5 THEN o.t END AS locked_at,
            CASE WHEN late THEN w.last_t ELSE o.t END AS last_t
        FROM (SELECT o.t IS NULL OR (w.last_t IS NOT NULL AND o.t < w.last_t) AS late,
                     w.locked_at IS NOT NULL AND o.t - w.locked_at < INTERVAL 15 MINUTE AS locked,
                     CASE WHEN w.locked_at IS NOT NULL THEN 0 ELSE w.fails END AS f0)
    ) s
)
SELECT file_name, line_number, username, t AS attempt_time, outcome, tries_left, minutes_left
FROM walk WHERE k > 0

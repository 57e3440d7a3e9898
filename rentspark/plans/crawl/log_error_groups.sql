-- Error records by site, message and the error named on their last continuation line.
WITH parts AS (
    SELECT DISTINCT run_id, line_no, line, regexp_extract(
        line,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:[0-5]\d) \[[^\]]*\] (DEBUG|INFO|WARNING|ERROR|CRITICAL): (.*)',
        ['time', 'level', 'message']) AS part
    FROM crawl_logs
), lines AS (
    SELECT run_id, line_no, line, TRY_CAST(part.time AS TIMESTAMP) AS logged_at,
        if(logged_at IS NULL, NULL, part.level) AS level, if(logged_at IS NULL, NULL, part.message) AS message
    FROM parts
), numbered AS (
    SELECT *, count(logged_at) OVER (PARTITION BY run_id ORDER BY line_no) AS record_no FROM lines
), errors AS (
    SELECT run_id, max(message) AS message, max(logged_at) AS logged_at,
        arg_max(split_part(line, ':', 1), line_no)
            FILTER (logged_at IS NULL AND NOT regexp_full_match(line, '[\t-\r\x{85}\pZ]*')) AS cause
    FROM numbered GROUP BY run_id, record_no HAVING max(level) IN ('ERROR', 'CRITICAL')
)
SELECT coalesce(site, 'unknown') AS site, message,
    coalesce(regexp_replace(cause, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), 'none') AS error_type,
    count(*) AS records, count(DISTINCT run_id) AS runs, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM errors LEFT JOIN crawl_runs USING (run_id)
GROUP BY ALL

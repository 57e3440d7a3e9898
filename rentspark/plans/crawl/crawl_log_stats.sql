-- One line of statistics per run.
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
), runs AS (
    SELECT run_id, count(*) AS line_count, count(logged_at) AS records,
        min(logged_at) AS first_at, max(logged_at) AS last_at, date_diff('second', first_at, last_at) AS runtime_s,
        count(*) FILTER (level = 'WARNING') AS warnings, count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS errors,
        arg_max(message, line_no) FILTER (regexp_full_match(message, 'Progress: \d+ pages, \d+ items')) AS progress,
        arg_max(message, line_no) FILTER (regexp_full_match(message, '(?s)Run closed \(.*\)')) AS closing
    FROM lines GROUP BY run_id
)
SELECT * EXCLUDE (progress, closing),
    TRY_CAST(string_split(progress, ' ')[2] AS BIGINT) AS pages,
    TRY_CAST(string_split(progress, ' ')[4] AS BIGINT) AS items,
    closing[13:-2] AS finish_reason
FROM runs

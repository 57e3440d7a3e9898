-- The sessions of each run once all responses have landed.
WITH marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER (PARTITION BY run_id ORDER BY micros) > 60e6, false) AS breaks
    FROM (SELECT DISTINCT fetch_id, run_id, status, epoch_us(fetched_at) AS micros FROM detail_docs)
), numbered AS (
    SELECT *, sum(breaks::INTEGER) OVER (PARTITION BY run_id ORDER BY micros) AS session_no FROM marked
)
SELECT run_id, make_timestamp(min(micros)) AS session_start, make_timestamp(max(micros)) AS session_end,
    count(*) AS responses, count(*) FILTER (status <> 200) AS failures
FROM numbered GROUP BY run_id, session_no

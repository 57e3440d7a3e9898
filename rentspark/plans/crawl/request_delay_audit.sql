-- The gaps between each run's consecutive responses.
WITH responses AS (
    SELECT DISTINCT fetch_id, run_id, epoch_us(fetched_at) AS micros FROM list_pages
    UNION ALL
    SELECT DISTINCT fetch_id, run_id, epoch_us(fetched_at) FROM detail_docs
), gaps AS (
    SELECT run_id, (micros - lag(micros) OVER (PARTITION BY run_id ORDER BY micros)) / 1e6 AS gap FROM responses
)
SELECT run_id, count(*) AS responses, count(*) FILTER (gap < 3) AS too_fast,
    min(gap) AS min_gap_s, median(gap) AS median_gap_s, max(gap) AS max_gap_s
FROM gaps GROUP BY run_id

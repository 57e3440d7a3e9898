-- Urls with several ok responses, comparing each body with the one before.
WITH responses AS (
    SELECT DISTINCT fetch_id, site, url, run_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        coalesce(body, '') AS body
    FROM detail_docs WHERE status = 200
), compared AS (
    SELECT *, body <> lag(body) OVER (PARTITION BY site, url ORDER BY fetched_at, fetch_id) AS differs FROM responses
)
SELECT site, url, count(*) AS responses, count(DISTINCT run_id) AS runs, count(DISTINCT body) AS bodies,
    count(*) FILTER (differs) AS changes, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM compared GROUP BY site, url HAVING count(*) >= 2

-- The detail urls that never gave a good response, and what to do about each.
WITH attempts AS (
    SELECT site, url, status, fetched_at,
        count(*) OVER same_url AS attempts,
        bool_or(status = 200) OVER same_url AS has_succeeded,
        row_number() OVER (PARTITION BY site, url ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM (SELECT DISTINCT fetch_id, site, url, status, fetched_at FROM detail_docs)
    WINDOW same_url AS (PARTITION BY site, url)
)
SELECT site, url, attempts, status AS last_status, fetched_at AS last_at,
    CASE WHEN status IN (404, 410) THEN 'gone' WHEN attempts >= 3 THEN 'give_up' ELSE 'retry' END AS action
FROM attempts WHERE age = 1 AND NOT has_succeeded

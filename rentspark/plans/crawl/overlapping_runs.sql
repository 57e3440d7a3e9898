-- Pairs of runs of one search whose times overlap.
WITH runs AS (
    SELECT run_id, search_id, epoch_us(started_at) AS starts, epoch_us(coalesce(finished_at, last_fetch)) AS ends
    FROM crawl_runs
    LEFT JOIN (SELECT run_id, max(fetched_at) AS last_fetch FROM detail_docs GROUP BY run_id) USING (run_id)
    WHERE ends IS NOT NULL
), urls AS (
    SELECT DISTINCT run_id, url FROM detail_docs WHERE status = 200
)
SELECT one.run_id, other.run_id AS other_run_id, one.search_id,
    (least(one.ends, other.ends) - greatest(one.starts, other.starts)) / 1e6 AS overlap_s,
    count(theirs.url) AS shared_urls
FROM runs one
JOIN runs other ON one.search_id = other.search_id AND one.run_id < other.run_id
LEFT JOIN urls ours ON ours.run_id = one.run_id
LEFT JOIN urls theirs ON theirs.run_id = other.run_id AND theirs.url = ours.url
WHERE overlap_s > 0
GROUP BY ALL

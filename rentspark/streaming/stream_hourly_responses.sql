-- The hourly counts once all responses have landed.
SELECT site, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS responses,
    count(*) FILTER (status = 200) AS ok_responses, count(*) FILTER (status IN (403, 429)) AS refused,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600e6) AS late,
    sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM detail_docs)
GROUP BY ALL

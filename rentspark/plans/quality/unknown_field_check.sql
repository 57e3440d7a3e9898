-- The named extra fields of the items.
SELECT site, field.name AS field_name, count(DISTINCT item_id) AS item_count,
    count(DISTINCT item_id) FILTER (NOT regexp_full_match(field.value, '[\t-\r\x{85}\pZ]*')) AS with_value,
    make_timestamp(epoch_us(min(scraped_at))) AS first_at, make_timestamp(epoch_us(max(scraped_at))) AS last_at
FROM (SELECT site, item_id, scraped_at, unnest(extra_fields) AS field FROM raw_items)
WHERE field.name IS NOT NULL
GROUP BY ALL

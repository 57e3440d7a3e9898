-- The state of each offer once all items have landed.
WITH items AS (
    SELECT DISTINCT
        * EXCLUDE (kaltmiete, offer_id),
        TRY_CAST(regexp_extract(
            COLUMNS(['kaltmiete']),
            '(?i)^[\t-\r\x{85}\pZ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan))[\t-\r\x{85}\pZ]*$',
            1) AS DOUBLE),
        TRY_CAST(regexp_extract(
            COLUMNS(['offer_id']),
            '^[\t-\r\x{85}\pZ]*([+-]?\d+)[\t-\r\x{85}\pZ]*$', 1) AS BIGINT)
    FROM raw_items
)
SELECT site, offer_id, item_id, make_timestamp(epoch_us(scraped_at)) AS scraped_at, title, kaltmiete,
    first_value(kaltmiete) OVER so_far AS first_rent, min(kaltmiete) OVER so_far AS min_rent,
    max(kaltmiete) OVER so_far AS max_rent, count(*) OVER so_far AS item_count
FROM items WHERE offer_id IS NOT NULL AND isfinite(kaltmiete)
WINDOW so_far AS (PARTITION BY site, offer_id ORDER BY items.scraped_at, item_id)
QUALIFY lead(item_id) OVER so_far IS NULL

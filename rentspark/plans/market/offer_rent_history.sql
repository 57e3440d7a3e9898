-- Stretches of equal rent in each offer's items.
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
), marked AS (
    SELECT *, kaltmiete IS DISTINCT FROM lag(kaltmiete) OVER crawls AS is_new
    FROM items WHERE offer_id IS NOT NULL AND isfinite(kaltmiete)
    WINDOW crawls AS (PARTITION BY site, offer_id ORDER BY scraped_at, item_id)
), numbered AS (
    SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY site, offer_id ORDER BY scraped_at, item_id) AS version_no
    FROM marked
), versions AS (
    SELECT site, offer_id, version_no::INTEGER AS version_no, min(kaltmiete) AS kaltmiete, count(*) AS item_count,
        make_timestamp(epoch_us(min(scraped_at))) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT site, offer_id, version_no, kaltmiete, lag(kaltmiete) OVER history AS previous_rent, item_count,
    valid_from, lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY site, offer_id ORDER BY version_no)

-- Each new offer comes from the earliest valid item of the first week in which a valid one landed.
WITH items AS (
    SELECT DISTINCT
        * EXCLUDE (kaltmiete, area, offer_id, postcode),
        TRY_CAST(regexp_extract(
            COLUMNS(['kaltmiete', 'area']),
            '(?i)^[\t-\r\x{85}\pZ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan))[\t-\r\x{85}\pZ]*$',
            1) AS DOUBLE),
        TRY_CAST(regexp_extract(
            COLUMNS(['offer_id', 'postcode']),
            '^[\t-\r\x{85}\pZ]*([+-]?\d+)[\t-\r\x{85}\pZ]*$', 1) AS BIGINT)
    FROM raw_items
)
SELECT site, offer_id, item_id, date_trunc('week', make_timestamp(epoch_us(landed_at)))::DATE AS batch_week,
    postcode, kaltmiete, area
FROM items ANTI JOIN rental USING (site, offer_id)
WHERE coalesce(len(extra_fields), 0) = 0
    AND offer_id IS NOT NULL AND kaltmiete IS NOT NULL AND area <> 0 AND postcode >= 10000
QUALIFY row_number() OVER (PARTITION BY site, offer_id ORDER BY batch_week, scraped_at, item_id) = 1

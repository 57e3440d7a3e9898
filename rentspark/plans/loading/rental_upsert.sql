-- The rental table after each offer's latest usable item has been merged into it.
WITH items AS (
    SELECT DISTINCT
        * EXCLUDE (warmmiete, kaltmiete, area, offer_id, postcode),
        TRY_CAST(regexp_extract(
            COLUMNS(['warmmiete', 'kaltmiete', 'area']),
            '(?i)^[\t-\r\x{85}\pZ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan))[\t-\r\x{85}\pZ]*$',
            1) AS DOUBLE),
        TRY_CAST(regexp_extract(
            COLUMNS(['offer_id', 'postcode']),
            '^[\t-\r\x{85}\pZ]*([+-]?\d+)[\t-\r\x{85}\pZ]*$', 1) AS BIGINT)
    FROM raw_items
), latest AS (
    SELECT * FROM items
    WHERE offer_id IS NOT NULL AND isfinite(kaltmiete) AND isfinite(area) AND area <> 0 AND postcode >= 10000
    QUALIFY row_number() OVER (PARTITION BY site, offer_id ORDER BY scraped_at DESC, item_id DESC) = 1
)
SELECT site, offer_id, rental_id AS old_rental_id, if(rental_id IS NULL, 'inserted', 'updated') AS action,
    latest.title, coalesce(rental.postcode, latest.postcode) AS postcode, latest.warmmiete, latest.kaltmiete,
    latest.area, latest.kaltmiete / latest.area AS preis_qm_kalt
FROM latest LEFT JOIN rental USING (site, offer_id)
UNION ALL
SELECT site, offer_id, rental_id, 'kept', title, postcode, warmmiete, kaltmiete, area, preis_qm_kalt
FROM rental ANTI JOIN latest USING (site, offer_id)

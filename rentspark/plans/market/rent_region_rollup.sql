-- Price statistics on four regional levels.
WITH offers AS (
    SELECT postcode, preis_qm_kalt, coalesce(state_name, 'unknown') AS in_state, coalesce(city, 'unknown') AS in_city,
        coalesce(district, 'unknown') AS in_district
    FROM rental LEFT JOIN postcode_geo USING (postcode)
    WHERE isfinite(preis_qm_kalt) AND preis_qm_kalt > 0
)
SELECT
    CASE grouping(in_state, in_city, in_district)
        WHEN 0 THEN 'district' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS region_level,
    coalesce(in_state, '') AS state_name, coalesce(in_city, '') AS city, coalesce(in_district, '') AS district,
    count(*) AS offers, count(DISTINCT postcode) AS postcodes,
    avg(preis_qm_kalt) AS mean_price, min(preis_qm_kalt) AS min_price, max(preis_qm_kalt) AS max_price
FROM offers GROUP BY ROLLUP (in_state, in_city, in_district) HAVING count(*) > 0

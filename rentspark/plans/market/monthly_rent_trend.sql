-- Each city's median price by month.
WITH priced AS (
    SELECT coalesce(city, 'unknown') AS city, preis_qm_kalt,
        date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS month_start
    FROM rental LEFT JOIN postcode_geo USING (postcode)
    WHERE isfinite(preis_qm_kalt) AND preis_qm_kalt > 0
), months AS (
    SELECT city, month_start, count(*) AS offers, median(preis_qm_kalt) AS median_price FROM priced GROUP BY ALL
)
SELECT months.*,
    (SELECT median(preis_qm_kalt) FROM priced
     WHERE priced.city = months.city
        AND date_diff('month', priced.month_start, months.month_start) BETWEEN 0 AND 2) AS median_3m,
    months.median_price / earlier.median_price AS year_ratio
FROM months
LEFT JOIN months earlier ON earlier.city = months.city AND earlier.month_start + INTERVAL 1 YEAR = months.month_start

-- Price statistics per postcode and size class, each offer counted once.
WITH offers AS (
    SELECT * FROM rental WHERE isfinite(preis_qm_kalt) AND preis_qm_kalt > 0
    QUALIFY row_number() OVER (PARTITION BY site, offer_id ORDER BY rental_id) = 1
)
SELECT postcode, CASE WHEN area < 40 THEN 'small' WHEN area < 80 THEN 'medium' ELSE 'large' END AS size_class,
    count(*) AS offers, avg(preis_qm_kalt) AS mean_price, quantile_cont(preis_qm_kalt, 0.25) AS p25,
    median(preis_qm_kalt) AS median_price, quantile_cont(preis_qm_kalt, 0.75) AS p75
FROM offers GROUP BY ALL

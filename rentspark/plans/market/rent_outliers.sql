-- Prices outside the fences of their postcode.
WITH with_quartiles AS (
    SELECT rental_id, postcode, preis_qm_kalt,
        quantile_cont(preis_qm_kalt, 0.25) OVER peers AS p25, quantile_cont(preis_qm_kalt, 0.75) OVER peers AS p75
    FROM rental WHERE isfinite(preis_qm_kalt) AND preis_qm_kalt > 0
    WINDOW peers AS (PARTITION BY postcode)
    QUALIFY count(*) OVER peers >= 5
)
SELECT *, CASE
    WHEN preis_qm_kalt < p25 - 1.5 * (p75 - p25) THEN 'low'
    WHEN preis_qm_kalt > p75 + 1.5 * (p75 - p25) THEN 'high' END AS side
FROM with_quartiles WHERE side IS NOT NULL

-- Total rents that are more than a euro off the sum of their parts.
WITH offers AS (
    SELECT *, warmmiete - kaltmiete - coalesce(nebenkosten, 0) - coalesce(heizungskosten, 0) AS difference FROM rental
)
SELECT rental_id, site, offer_id, warmmiete, difference,
    CASE
        WHEN warmmiete < kaltmiete THEN 'below_base_rent'
        WHEN abs(difference + heizungskosten) <= 1 THEN 'excludes_heating'
        WHEN nebenkosten IS NULL AND difference > 0 THEN 'unlisted_costs'
        ELSE 'unexplained'
    END AS finding
FROM offers WHERE isfinite(difference) AND abs(difference) > 1

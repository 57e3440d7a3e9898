-- The closest offer of the other portal within the tolerances.
WITH usable AS (
    SELECT * FROM rental
    WHERE abs(geo_latitude) <= 90 AND abs(geo_longitude) <= 180 AND isfinite(kaltmiete) AND isfinite(area)
)
SELECT a.rental_id, b.rental_id AS match_rental_id, postcode, b.kaltmiete AS match_kaltmiete, b.area AS match_area
FROM usable a JOIN usable b USING (postcode, num_rooms)
WHERE a.site = 'portal_a' AND b.site = 'portal_b'
    AND abs(a.area - b.area) <= 1 AND abs(a.kaltmiete - b.kaltmiete) <= 20
    AND abs(a.geo_latitude - b.geo_latitude) <= 1e-3 AND abs(a.geo_longitude - b.geo_longitude) <= 1e-3
QUALIFY row_number() OVER (
    PARTITION BY a.rental_id ORDER BY abs(a.kaltmiete - b.kaltmiete), abs(a.area - b.area), b.rental_id) = 1

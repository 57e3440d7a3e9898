-- The price with an amenity against the price without, within postcodes.
WITH per_postcode AS (
    SELECT amenity, postcode, count(*) FILTER (flag = 1) AS with_it, count(*) FILTER (flag = 0) AS without_it,
        avg(preis_qm_kalt) FILTER (flag = 1) / avg(preis_qm_kalt) FILTER (flag = 0) AS ratio
    FROM rental UNPIVOT (flag FOR amenity IN (
        balcony, kitchen_availability, cellar, pets_allowed, elevator, garden, handicap_accessible))
    WHERE isfinite(preis_qm_kalt) AND preis_qm_kalt > 0
    GROUP BY ALL HAVING with_it > 0 AND without_it > 0
), amenities AS (
    SELECT unnest(
        ['balcony', 'kitchen_availability', 'cellar', 'pets_allowed', 'elevator', 'garden', 'handicap_accessible']
    ) AS amenity
)
SELECT amenity, count(postcode) AS postcodes,
    coalesce(sum(with_it), 0)::BIGINT AS offers_with, coalesce(sum(without_it), 0)::BIGINT AS offers_without,
    sum(ratio * least(with_it, without_it)) / sum(least(with_it, without_it)) AS price_ratio
FROM amenities LEFT JOIN per_postcode USING (amenity) GROUP BY amenity

-- The newest 200 rows of each site, city and property type.
WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY site, city, property_type ORDER BY loaded_at DESC, rental_id DESC) - 1 AS place
    FROM rental LEFT JOIN postcode_geo USING (postcode)
)
SELECT rental_id, site, city, property_type, offer_id, make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    (place // 100 + 1)::INTEGER AS page_no, (place % 100)::INTEGER AS pos
FROM placed WHERE place < 200

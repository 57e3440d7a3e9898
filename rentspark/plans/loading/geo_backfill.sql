-- Each row's own coordinates if both are there, else its postcode's, else none.
WITH sourced AS (
    SELECT *, CASE
        WHEN NOT (isnan(geo_latitude) OR isnan(geo_longitude)) THEN 'own'
        WHEN NOT (isnan(latitude) OR isnan(longitude)) THEN 'postcode'
        ELSE 'none' END AS geo_source
    FROM rental LEFT JOIN postcode_geo USING (postcode)
)
SELECT rental_id, postcode,
    CASE geo_source WHEN 'own' THEN geo_latitude WHEN 'postcode' THEN latitude END AS geo_latitude,
    CASE geo_source WHEN 'own' THEN geo_longitude WHEN 'postcode' THEN longitude END AS geo_longitude,
    geo_source
FROM sourced

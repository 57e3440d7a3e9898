-- Map cells at three zoom levels.
SELECT cells_per_degree,
    floor(cells_per_degree * geo_latitude)::INTEGER AS cell_y,
    floor(cells_per_degree * geo_longitude)::INTEGER AS cell_x,
    count(*) AS offers, median(preis_qm_kalt) AS median_price, count(DISTINCT postcode) AS postcodes
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM rental)
WHERE isfinite(preis_qm_kalt) AND preis_qm_kalt > 0 AND abs(geo_latitude) <= 90 AND abs(geo_longitude) <= 180
GROUP BY ALL

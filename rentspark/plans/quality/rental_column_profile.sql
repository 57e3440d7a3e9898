-- The offer columns turned into rows, one type at a time.
SELECT site, column_name, count(*) AS row_count, count(*) - count(value) AS nulls,
    count(*) FILTER (regexp_full_match(value, '[\t-\r\x{85}\pZ]*')) AS blanks,
    0::BIGINT AS zeros, 0::BIGINT AS non_finite, count(DISTINCT value) AS distinct_values
FROM rental UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    title, url, image, property_type, kaution, address, energy_efficiency_class, energy_consumption,
    freetext_property_description, freetext_area_description, freetext_other, heating, available_from_date))
GROUP BY site, column_name
UNION ALL
SELECT site, column_name, count(*), count(*) - count(value), 0,
    count(*) FILTER (value = 0), count(*) FILTER (NOT isfinite(value)), count(DISTINCT value + 0)
FROM rental UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    warmmiete, kaltmiete, nebenkosten, heizungskosten, area, num_rooms, geo_latitude, geo_longitude, preis_qm_kalt))
GROUP BY site, column_name
UNION ALL
SELECT site, column_name, count(*), count(*) - count(value), 0, count(*) FILTER (value = 0), 0, count(DISTINCT value)
FROM rental UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    postcode, offer_id, balcony, energy_building_year, kitchen_availability, cellar, pets_allowed, elevator,
    floor_level, garden, handicap_accessible))
GROUP BY site, column_name

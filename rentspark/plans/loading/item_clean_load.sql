-- The earliest valid item of each offer that is not stored, cleaned and geocoded.
WITH items AS (
    SELECT DISTINCT
        * EXCLUDE (warmmiete, kaltmiete, nebenkosten, heizungskosten, area, num_rooms,
                   geo_latitude, geo_longitude, offer_id, postcode, balcony, kitchen_availability,
                   cellar, pets_allowed, elevator, garden, handicap_accessible, energy_building_year,
                   floor_level),
        TRY_CAST(regexp_extract(
            COLUMNS(['warmmiete', 'kaltmiete', 'nebenkosten', 'heizungskosten', 'area',
                     'num_rooms', 'geo_latitude', 'geo_longitude']),
            '(?i)^[\t-\r\x{85}\pZ]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan))[\t-\r\x{85}\pZ]*$',
            1) AS DOUBLE),
        TRY_CAST(regexp_extract(
            COLUMNS(['offer_id', 'postcode']),
            '^[\t-\r\x{85}\pZ]*([+-]?\d+)[\t-\r\x{85}\pZ]*$', 1) AS BIGINT),
        TRY_CAST(regexp_extract(
            COLUMNS(['balcony', 'kitchen_availability', 'cellar', 'pets_allowed', 'elevator',
                     'garden', 'handicap_accessible', 'energy_building_year', 'floor_level']),
            '^[\t-\r\x{85}\pZ]*([+-]?\d+)[\t-\r\x{85}\pZ]*$', 1) AS INTEGER)
    FROM raw_items
)
SELECT
    site, title, url, image, property_type, warmmiete, kaltmiete, nebenkosten, heizungskosten, kaution, area,
    coalesce(nullif(num_rooms, 0), 1) AS num_rooms,
    address,
    postcode,
    if(geo_latitude IS NULL OR geo_longitude IS NULL, latitude, geo_latitude) AS geo_latitude,
    if(geo_latitude IS NULL OR geo_longitude IS NULL, longitude, geo_longitude) AS geo_longitude,
    offer_id,
    coalesce(balcony, 0) AS balcony,
    coalesce(energy_building_year, 0) AS energy_building_year,
    coalesce(kitchen_availability, 0) AS kitchen_availability,
    coalesce(cellar, 0) AS cellar,
    coalesce(pets_allowed, 0) AS pets_allowed,
    energy_efficiency_class,
    energy_consumption,
    coalesce(elevator, 0) AS elevator,
    floor_level,
    coalesce(garden, 0) AS garden,
    coalesce(handicap_accessible, 0) AS handicap_accessible,
    freetext_property_description, freetext_area_description, freetext_other, heating,
    kaltmiete / area AS preis_qm_kalt,
    available_from_date
FROM items ANTI JOIN rental USING (site, offer_id) LEFT JOIN postcode_geo USING (postcode)
WHERE coalesce(len(extra_fields), 0) = 0
    AND offer_id IS NOT NULL AND kaltmiete IS NOT NULL AND area <> 0 AND postcode >= 10000
QUALIFY row_number() OVER (PARTITION BY site, offer_id ORDER BY scraped_at, item_id) = 1

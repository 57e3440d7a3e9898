-- Every item once per feed format, unchanged.
SELECT DISTINCT unnest(['json', 'csv']) AS feed_format, item_id, make_timestamp(epoch_us(scraped_at)) AS scraped_at,
    title, address, postcode, kaltmiete, kaution, freetext_property_description
FROM raw_items

-- Every item once, under the stamp of its run.
SELECT DISTINCT item_id, raw_items.site,
    coalesce(strftime(make_timestamp(epoch_us(started_at)), '%y%m%d_%H%M'), 'unknown') AS run_stamp,
    run_id, offer_id, title, kaltmiete, postcode, freetext_property_description
FROM raw_items LEFT JOIN crawl_runs USING (run_id)

-- The first-loaded row of each offer.
SELECT site, offer_id, rental_id, kaltmiete, make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS load_month,
    count(*) OVER (PARTITION BY site, offer_id) AS copies
FROM rental
QUALIFY row_number() OVER (PARTITION BY site, offer_id ORDER BY rental.loaded_at, rental_id) = 1

-- Each site's distinct ids in ascending order.
SELECT DISTINCT site, offer_id,
    dense_rank() OVER (PARTITION BY site ORDER BY offer_id) AS id_rank,
    count(*) OVER (PARTITION BY site) AS site_rows
FROM rental

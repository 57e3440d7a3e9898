-- The move-in text as a day that exists, or as the day of loading.
WITH texts AS (
    SELECT rental_id, make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on,
        lower(regexp_replace(available_from_date, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS text,
        regexp_replace(text, '^ab ', '') AS rest,
        CASE
            WHEN regexp_full_match(rest, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(rest, '%d.%m.%Y')::DATE
            WHEN regexp_full_match(rest, '\d{4}-\d\d-\d\d') THEN TRY_CAST(rest AS DATE) END AS stated
    FROM rental
)
SELECT rental_id,
    CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN year(stated) >= 1900 THEN 'date'
        WHEN rest IN ('sofort', 'immediately') THEN 'immediate'
        ELSE 'other' END AS kind,
    CASE kind WHEN 'date' THEN stated WHEN 'immediate' THEN loaded_on END AS available_on,
    (available_on - loaded_on)::INTEGER AS lead_days
FROM texts

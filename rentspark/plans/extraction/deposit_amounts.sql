-- The deposit text split into a plain or German figure and a unit.
WITH parts AS (
    SELECT rental_id, kaltmiete,
        lower(regexp_replace(coalesce(kaution, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS text,
        regexp_extract(
            text,
            '^(?:(\d+(?:\.\d\d?)?)|(\d+(?:\.\d\d\d)*(?:,\d\d?|,-)?))(?: *(€|eur|kaltmieten|monatsmieten|nkm))?$',
            ['plain', 'german', 'unit']) AS piece,
        replace(replace(replace(piece['german'], ',-', ''), '.', ''), ',', '.') AS german,
        TRY_CAST(piece['plain'] || german AS DOUBLE) AS figure
    FROM rental
)
SELECT rental_id,
    CASE
        WHEN text = '' THEN 'missing'
        WHEN figure IS NULL THEN 'other'
        WHEN piece['unit'] IN ('', '€', 'eur') THEN 'amount'
        ELSE 'months' END AS kind,
    CASE WHEN kind = 'amount' THEN figure WHEN isfinite(figure * kaltmiete) THEN figure * kaltmiete END AS deposit
FROM parts

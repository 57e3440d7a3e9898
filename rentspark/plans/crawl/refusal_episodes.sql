-- Unbroken series of refused responses within a run. In such a series the two numberings keep their distance.
WITH responses AS (
    SELECT run_id, fetched_at, fetch_id, status IN (403, 429) AS refused, false AS is_detail FROM list_pages
    UNION
    SELECT run_id, fetched_at, fetch_id, status IN (403, 429), true FROM detail_docs
), numbered AS (
    SELECT *, row_number() OVER in_order AS response_no, lead(fetched_at) OVER in_order AS next_at,
        row_number() OVER (PARTITION BY run_id, refused ORDER BY fetched_at, fetch_id, is_detail) AS refusal_no
    FROM responses
    WINDOW in_order AS (PARTITION BY run_id ORDER BY fetched_at, fetch_id, is_detail)
)
SELECT run_id, response_no - refusal_no AS answers_before, count(*) AS refusals,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at, last(next_at ORDER BY response_no) AS resumed_at
FROM numbered WHERE refused GROUP BY run_id, answers_before

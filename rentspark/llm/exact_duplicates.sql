WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       row_number() OVER (equals ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM hashed
WINDOW equals AS (PARTITION BY text_sha256)

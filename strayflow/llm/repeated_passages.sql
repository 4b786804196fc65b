WITH
-- Two hexadecimal digits per byte, so that positions count bytes.
contents AS MATERIALIZED (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
places AS (
    SELECT doc_id, place, digits[2 * place + 1 : 2 * place + 2] AS byte,
        CASE WHEN 2 * place + 800 <= strlen(digits) THEN md5_number(digits[2 * place + 1 : 2 * place + 800]) END AS passage
    FROM (SELECT *, unnest(range(strlen(digits) // 2)) AS place FROM contents)
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS removed
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM places)
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id

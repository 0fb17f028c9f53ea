-- Digests the 400 bytes from every byte on, and counts how often each digest occurs.
WITH places AS (
    SELECT doc_id, content, unnest(generate_series(1, octet_length(content))) AS place
    FROM (SELECT doc_id, encode(text) AS content FROM documents)
), strings AS (
    SELECT
        doc_id,
        place,
        hex(content[place:place]) AS digits,
        CASE WHEN place + 399 <= octet_length(content) THEN md5_number(content[place:place + 399]) END AS digest
    FROM places
), judged AS (
    SELECT doc_id, place, digits, count(digest) OVER (PARTITION BY digest) > 1 AS is_repeat FROM strings
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS is_removed FROM judged
), runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id

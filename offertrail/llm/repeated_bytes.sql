WITH texts AS (
    SELECT doc_id, coalesce(encode(text), ''::BLOB) AS bytes FROM documents
),
places AS (
    SELECT doc_id, place, bytes[place:place + 49] AS following
    FROM (SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts)
),
starts AS (
    SELECT doc_id, place, hex(following[1:1]) AS byte,
           octet_length(following) = 50
               AND min(doc_id) OVER (PARTITION BY following) < doc_id AS repeated
    FROM places
),
covered AS (
    SELECT *, bool_or(repeated)
        OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM starts
),
edges AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS was_removed
    FROM covered
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT was_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN edges USING (doc_id)
GROUP BY doc_id

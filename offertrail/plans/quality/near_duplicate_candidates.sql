WITH people AS (
    SELECT DISTINCT
        candidate_id,
        lower(trim(full_name, ' ')) AS name,
        string_split(lower(trim(email, ' ')), '') AS letters
    FROM candidates
    WHERE trim(full_name, ' ') <> '' AND trim(email, ' ') <> ''
),
-- levenshtein counts bytes, so each pair is first respelt with one byte for every code point.
distances AS (
    SELECT
        a.candidate_id AS candidate_id_a,
        b.candidate_id AS candidate_id_b,
        list_sort(list_distinct(a.letters || b.letters)) AS alphabet,
        levenshtein(
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], '')
        ) AS distance
    FROM people AS a
    JOIN people AS b ON a.name = b.name AND a.candidate_id < b.candidate_id
)
SELECT candidate_id_a, candidate_id_b, min(distance)::INT AS email_distance
FROM distances
WHERE distance IN (1, 2)
GROUP BY ALL

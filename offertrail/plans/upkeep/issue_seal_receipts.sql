WITH RECURSIVE entries AS (
    SELECT DISTINCT
        signed_timestamp::DATE AS signing_day,
        offer_id,
        offer_hash,
        sha256(offer_id || '|' || offer_hash) AS leaf
    FROM offers
    WHERE offer_hash IS NOT NULL AND signed_timestamp IS NOT NULL
),
levels AS (
    SELECT signing_day, list_sort(list(DISTINCT sha256(offer_id || '|' || offer_hash))) AS nodes, 0 AS height
    FROM entries
    GROUP BY signing_day
    UNION ALL
    SELECT
        signing_day,
        [
            coalesce(sha256(nodes[i] || nodes[i + 1]), nodes[i])
            FOR i IN generate_series(1, len(nodes), 2)
        ],
        height + 1
    FROM levels
    WHERE len(nodes) > 1
),
placed AS (
    SELECT entries.*, list_position(nodes, leaf) - 1 AS place
    FROM entries JOIN levels USING (signing_day)
    WHERE height = 0
)
SELECT
    signing_day, offer_id, offer_hash, leaf,
    coalesce(string_agg(
        if((place >> height) % 2 = 1, 'L', 'R') || nodes[xor(place >> height, 1) + 1],
        ',' ORDER BY height
    ), '') AS proof,
    arg_max(nodes[1], height) AS root
FROM placed JOIN levels USING (signing_day)
GROUP BY signing_day, offer_id, offer_hash, leaf

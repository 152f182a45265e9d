WITH RECURSIVE levels AS (
    SELECT
        signed_timestamp::DATE AS signing_day,
        list_sort(list(DISTINCT sha256(offer_id || '|' || offer_hash))) AS nodes,
        len(nodes) AS leaves,
        0 AS rounds
    FROM offers
    WHERE offer_hash IS NOT NULL AND signed_timestamp IS NOT NULL
    GROUP BY signing_day
    UNION ALL
    SELECT
        signing_day,
        [
            coalesce(sha256(nodes[i] || nodes[i + 1]), nodes[i])
            FOR i IN generate_series(1, len(nodes), 2)
        ],
        leaves,
        rounds + 1
    FROM levels
    WHERE len(nodes) > 1
)
SELECT signing_day, leaves, rounds, nodes[1] AS root
FROM levels
WHERE len(nodes) = 1

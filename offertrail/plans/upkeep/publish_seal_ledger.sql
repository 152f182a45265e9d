WITH RECURSIVE mended AS (
    SELECT
        signed_timestamp::DATE AS signing_day,
        offer_id,
        offer_hash IS NULL AS is_new,
        coalesce(offer_hash, sha256(concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None'), 'OFFER_V1'
        ))) AS stored_hash
    FROM offers
    WHERE signed_timestamp < '2026-04-01'
),
entries AS (
    SELECT signing_day, offer_id, stored_hash AS offer_hash, bool_or(is_new) AS newly_sealed
    FROM mended
    GROUP BY ALL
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
)
SELECT
    entries.*,
    if(signing_day < '2026-03-01', DATE '2026-03-01', DATE '2026-04-01') AS published_on,
    nodes[1] AS root
FROM entries JOIN levels USING (signing_day)
WHERE len(nodes) = 1

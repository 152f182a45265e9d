WITH RECURSIVE editions AS (
    SELECT 'published' AS edition, * FROM offers
    UNION ALL
    SELECT 'current', * FROM offers ANTI JOIN offer_changes USING (offer_id)
    UNION ALL
    SELECT 'current', * EXCLUDE (change_id, changed_at)
    FROM offer_changes
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
levels AS (
    SELECT
        edition,
        signed_timestamp::DATE AS signing_day,
        list_sort(list(DISTINCT sha256(offer_id || '|' || offer_hash))) AS nodes,
        len(nodes) AS leaves
    FROM editions
    WHERE offer_hash IS NOT NULL AND signed_timestamp IS NOT NULL
    GROUP BY edition, signing_day
    UNION ALL
    SELECT
        edition,
        signing_day,
        [
            coalesce(sha256(nodes[i] || nodes[i + 1]), nodes[i])
            FOR i IN generate_series(1, len(nodes), 2)
        ],
        leaves
    FROM levels
    WHERE len(nodes) > 1
)
SELECT
    signing_day,
    before.leaves AS published_leaves,
    before.nodes[1] AS published_root,
    coalesce(after.leaves, 0) AS leaves,
    after.nodes[1] AS root
FROM (FROM levels WHERE edition = 'published' AND len(nodes) = 1) AS before
LEFT JOIN (FROM levels WHERE edition = 'current' AND len(nodes) = 1) AS after USING (signing_day)
WHERE published_root IS DISTINCT FROM root

WITH versions AS (
    SELECT signed_timestamp, offer_id, offer_hash, false AS is_current FROM offers
    UNION ALL
    SELECT signed_timestamp, offer_id, offer_hash, true
    FROM offers ANTI JOIN offer_changes USING (offer_id)
    UNION ALL
    SELECT signed_timestamp, offer_id, offer_hash, true
    FROM offer_changes
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
sets AS (
    SELECT
        signed_timestamp::DATE AS signing_day,
        offer_id,
        coalesce(list(offer_hash) FILTER (NOT is_current), []) AS published,
        coalesce(list(offer_hash) FILTER (is_current), []) AS present
    FROM versions
    WHERE offer_hash IS NOT NULL AND signed_timestamp < '2026-04-01'
    GROUP BY ALL
)
SELECT
    signing_day,
    offer_id,
    CASE WHEN published = [] THEN 'ADDED' WHEN present = [] THEN 'REMOVED' ELSE 'CHANGED' END
        AS finding,
    list_min([h FOR h IN published IF NOT list_contains(present, h)]) AS published_hash,
    list_min([h FOR h IN present IF NOT list_contains(published, h)]) AS current_hash
FROM sets
WHERE list_sort(list_distinct(published)) <> list_sort(list_distinct(present))

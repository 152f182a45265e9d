WITH saves AS (
    SELECT
        *,
        sha256(concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None'), 'OFFER_V1'
        )) AS seal
    FROM offer_changes
),
judged AS (
    SELECT DISTINCT
        offer_id, change_id, changed_at,
        CASE
            WHEN offer_hash IS NULL THEN 'UNSIGNED'
            WHEN offer_hash = seal THEN 'VERIFIED'
            ELSE 'TAMPERED'
        END AS status
    FROM saves
)
SELECT
    offer_id,
    last(change_id ORDER BY changed_at, change_id) AS last_change_id,
    last(judged.status ORDER BY changed_at, change_id) AS status,
    count(*) FILTER (judged.status = 'TAMPERED') AS tampered_changes,
    min(changed_at) FILTER (judged.status = 'TAMPERED') AS first_tampered_at
FROM judged
GROUP BY offer_id

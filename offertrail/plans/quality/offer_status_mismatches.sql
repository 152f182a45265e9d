WITH positions AS (
    SELECT
        *,
        ['Created', 'Sent', 'Viewed', 'Signed', 'Accepted'] AS stages,
        CASE offer_status
            WHEN 'Expired' THEN 3
            WHEN 'Declined' THEN 4
            ELSE list_position(stages, offer_status)
        END AS claimed,
        CASE
            WHEN accepted_timestamp IS NOT NULL THEN 5
            WHEN signed_timestamp IS NOT NULL THEN 4
            WHEN viewed_timestamp IS NOT NULL THEN 3
            WHEN sent_timestamp IS NOT NULL THEN 2
            ELSE 1
        END AS reached
    FROM offers
)
SELECT
    offer_id,
    offer_status,
    stages[reached] AS furthest_stage,
    CASE
        WHEN claimed IS NULL THEN 'UNKNOWN_STATUS'
        WHEN claimed < reached THEN 'STATUS_BEHIND'
        ELSE 'STATUS_AHEAD'
    END AS finding
FROM positions
WHERE claimed IS DISTINCT FROM reached

WITH logged AS (
    SELECT
        offer_id,
        min(candidate_id) AS candidate_id,
        min(event_timestamp) FILTER (event_name = 'Offer Created') AS created_timestamp,
        min(event_timestamp) FILTER (event_name = 'Offer Sent') AS sent_timestamp,
        min(event_timestamp) FILTER (event_name = 'Offer Viewed') AS viewed_timestamp,
        min(event_timestamp) FILTER (event_name = 'Offer Signed') AS signed_timestamp,
        min(event_timestamp) FILTER (event_name = 'Offer Accepted') AS accepted_timestamp
    FROM offer_events
    WHERE offer_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IN (
        'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted'
    )
    GROUP BY offer_id
)
SELECT
    offer_id, kept.candidate_id, offer_status, offer_hash,
    coalesce(kept.created_timestamp, logged.created_timestamp) AS created_timestamp,
    coalesce(kept.sent_timestamp, logged.sent_timestamp) AS sent_timestamp,
    coalesce(kept.viewed_timestamp, logged.viewed_timestamp) AS viewed_timestamp,
    coalesce(kept.signed_timestamp, logged.signed_timestamp) AS signed_timestamp,
    coalesce(kept.accepted_timestamp, logged.accepted_timestamp) AS accepted_timestamp,
    CASE
        WHEN (kept.created_timestamp IS NULL AND logged.created_timestamp IS NOT NULL)
            OR (kept.sent_timestamp IS NULL AND logged.sent_timestamp IS NOT NULL)
            OR (kept.viewed_timestamp IS NULL AND logged.viewed_timestamp IS NOT NULL)
            OR (kept.signed_timestamp IS NULL AND logged.signed_timestamp IS NOT NULL)
            OR (kept.accepted_timestamp IS NULL AND logged.accepted_timestamp IS NOT NULL)
            THEN 'FILLED'
        ELSE 'KEPT'
    END AS action
FROM offers AS kept
LEFT JOIN logged USING (offer_id)
UNION ALL BY NAME
SELECT
    *,
    ['Created', 'Sent', 'Viewed', 'Signed', 'Accepted'][CASE
        WHEN accepted_timestamp IS NOT NULL THEN 5
        WHEN signed_timestamp IS NOT NULL THEN 4
        WHEN viewed_timestamp IS NOT NULL THEN 3
        WHEN sent_timestamp IS NOT NULL THEN 2
        ELSE 1
    END] AS offer_status,
    'INSERTED' AS action
FROM logged
ANTI JOIN offers USING (offer_id)

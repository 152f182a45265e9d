WITH on_file AS (
    SELECT
        offer_id,
        unnest(['Created', 'Sent', 'Viewed', 'Signed', 'Accepted']) AS stage,
        unnest([
            min(created_timestamp), min(sent_timestamp), min(viewed_timestamp),
            min(signed_timestamp), min(accepted_timestamp)
        ]) AS table_time
    FROM offers
    GROUP BY offer_id
),
logged AS (
    SELECT offer_id, event_name[7:] AS stage, min(event_timestamp) AS log_time
    FROM offer_events
    WHERE offer_id IS NOT NULL AND event_name IN (
        'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted'
    )
    GROUP BY ALL
)
SELECT
    offer_id, stage, table_time, log_time,
    CASE
        WHEN on_file.offer_id IS NULL THEN 'UNKNOWN_OFFER'
        WHEN table_time IS NULL THEN 'MISSING_TIMESTAMP'
        WHEN log_time IS NULL THEN 'MISSING_EVENT'
        ELSE 'TIME_DIFFERS'
    END AS finding
FROM on_file
FULL JOIN logged USING (offer_id, stage)
WHERE table_time IS DISTINCT FROM log_time

WITH RECURSIVE stages AS (
    SELECT
        unnest([1, 2, 3, 4, 5, 6]) AS stage_order,
        unnest([
            'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted',
            'Interview Scheduled'
        ]) AS event_name
),
steps AS (
    SELECT offer_id, stage_order, event_timestamp
    FROM offer_events
    JOIN stages USING (event_name)
    WHERE offer_id IS NOT NULL AND event_timestamp IS NOT NULL
),
chains AS (
    FROM steps WHERE stage_order = 1
    UNION
    SELECT steps.*
    FROM chains
    JOIN steps USING (offer_id)
    WHERE steps.stage_order = chains.stage_order + 1
        AND steps.event_timestamp >= chains.event_timestamp
)
SELECT
    *,
    (
        SELECT count(DISTINCT offer_id) FROM steps WHERE stage_order = stages.stage_order
    ) AS offers_logged,
    (
        SELECT count(DISTINCT offer_id) FROM chains WHERE stage_order = stages.stage_order
    ) AS offers_in_order
FROM stages

WITH moments AS (
    SELECT 'ALL' AS scope, event_timestamp FROM offer_events
    UNION
    SELECT event_name, event_timestamp
    FROM offer_events
    WHERE event_name IN (
        'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted',
        'Interview Scheduled'
    )
)
SELECT
    scope,
    lag(event_timestamp) OVER (PARTITION BY scope ORDER BY event_timestamp) AS gap_start,
    event_timestamp AS gap_end,
    epoch(gap_end - gap_start) / 3600 AS gap_hours
FROM moments
QUALIFY gap_hours > 24

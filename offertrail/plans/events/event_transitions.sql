WITH stages AS (
    SELECT
        unnest([1, 2, 3, 4, 5, 6]) AS stage_order,
        unnest([
            'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted',
            'Interview Scheduled'
        ]) AS event_name
),
moves AS (
    SELECT
        offer_id,
        event_name AS from_event,
        lead(event_name, 1, 'END') OVER journey AS to_event,
        epoch(lead(event_timestamp) OVER journey - event_timestamp) AS duration
    FROM (SELECT DISTINCT * FROM offer_events)
    JOIN stages USING (event_name)
    WHERE offer_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW journey AS (PARTITION BY offer_id ORDER BY event_timestamp, stage_order, event_id)
)
SELECT
    from_event,
    to_event,
    count(*) AS transitions,
    count(DISTINCT offer_id) AS offers,
    avg(duration) AS mean_seconds
FROM moves
GROUP BY ALL

WITH stages AS (
    SELECT
        unnest([1, 2, 3, 4, 5, 6]) AS stage_order,
        unnest([
            'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted',
            'Interview Scheduled'
        ]) AS event_name
),
firsts AS (
    SELECT offer_id, stage_order, event_name, min(event_timestamp) AS reached_at
    FROM offer_events
    JOIN stages USING (event_name)
    WHERE offer_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
),
journeys AS (
    SELECT
        string_agg(event_name, ' > ' ORDER BY reached_at, stage_order) AS journey,
        epoch(max(reached_at) - min(reached_at)) / 3600 AS duration
    FROM firsts
    GROUP BY offer_id
)
SELECT
    journey,
    count(*) AS offers,
    count(*) / (SELECT count(*) FROM journeys) AS share,
    avg(duration) AS mean_hours
FROM journeys
GROUP BY journey

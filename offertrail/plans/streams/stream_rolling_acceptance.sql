WITH windowed AS (
    SELECT
        event_name,
        date_trunc('hour', event_timestamp) - to_hours(unnest(range(24))) AS window_start
    FROM offer_events
    WHERE event_timestamp IS NOT NULL
        AND event_name IN ('Offer Viewed', 'Offer Signed', 'Offer Accepted')
)
SELECT
    window_start,
    count(*) FILTER (event_name = 'Offer Viewed') AS viewed,
    count(*) FILTER (event_name = 'Offer Signed') AS signed,
    count(*) FILTER (event_name = 'Offer Accepted') AS accepted,
    coalesce(round_even(accepted / nullif(signed, 0) * 100, 2), 0) AS acceptance_rate_pct,
    acceptance_rate_pct < 70 AS alert
FROM windowed
GROUP BY window_start

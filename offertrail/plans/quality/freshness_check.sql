WITH totals AS (
    SELECT
        unnest([TIMESTAMP '2026-04-01', TIMESTAMP '2026-05-01']) AS as_of,
        max(event_timestamp) AS last_event_time,
        count(*) AS total_events
    FROM offer_events
)
SELECT
    as_of,
    CASE
        WHEN last_event_time IS NULL THEN 'FAIL'
        WHEN epoch(as_of - last_event_time) <= 24 * 3600 THEN 'PASS'
        ELSE 'STALE'
    END AS status,
    last_event_time,
    round_even(epoch(as_of - last_event_time) / 3600, 2) AS age_hours,
    24 AS sla_hours,
    total_events,
    if(status = 'FAIL', 'The log holds no event with a time.', NULL) AS reason
FROM totals

WITH steps (step, from_stage, to_stage) AS (
    VALUES
        (1, 'Created', 'Sent'),
        (2, 'Sent', 'Viewed'),
        (3, 'Viewed', 'Signed'),
        (4, 'Signed', 'Accepted'),
        (5, 'Created', 'Accepted')
),
waits AS (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS step,
        floor(epoch(unnest([
            sent_timestamp - created_timestamp,
            viewed_timestamp - sent_timestamp,
            signed_timestamp - viewed_timestamp,
            accepted_timestamp - signed_timestamp,
            accepted_timestamp - created_timestamp
        ])))::BIGINT AS wait
    FROM offers
),
ranked AS (
    SELECT
        *,
        count(*) FILTER (wait >= 0) OVER (PARTITION BY step ORDER BY wait) AS covered,
        count(*) FILTER (wait >= 0) OVER (PARTITION BY step) AS valid
    FROM waits
)
SELECT
    from_stage,
    to_stage,
    count(*) FILTER (wait >= 0) AS waits,
    count(*) FILTER (wait < 0) AS negative_waits,
    avg(wait) FILTER (wait >= 0) AS mean_seconds,
    min(wait) FILTER (wait >= 0 AND covered * 100 >= valid * 50) AS p50_seconds,
    min(wait) FILTER (wait >= 0 AND covered * 100 >= valid * 90) AS p90_seconds,
    min(wait) FILTER (wait >= 0 AND covered * 100 >= valid * 99) AS p99_seconds,
    max(wait) FILTER (wait >= 0) AS max_seconds
FROM steps
LEFT JOIN ranked USING (step)
GROUP BY ALL

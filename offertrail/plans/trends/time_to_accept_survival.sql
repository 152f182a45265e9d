WITH durations AS (
    SELECT
        coalesce(accepted_timestamp <= TIMESTAMP '2026-04-01', false) AS is_accepted,
        floor(
            epoch(if(is_accepted, accepted_timestamp, TIMESTAMP '2026-04-01') - created_timestamp)
            / 3600
        )::BIGINT AS duration
    FROM offers
    WHERE created_timestamp <= TIMESTAMP '2026-04-01'
        AND coalesce(accepted_timestamp >= created_timestamp, true)
),
acceptances AS (
    SELECT duration AS elapsed_hours, count(*) AS accepted
    FROM durations
    WHERE is_accepted
    GROUP BY ALL
)
SELECT *, product(1 - accepted / at_risk) OVER (ORDER BY elapsed_hours) AS still_unaccepted
FROM (
    SELECT
        elapsed_hours,
        (SELECT count(*) FROM durations WHERE duration >= elapsed_hours) AS at_risk,
        accepted
    FROM acceptances
)

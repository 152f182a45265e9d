WITH deadlines AS (
    SELECT *, created_timestamp + to_hours(24 * age_days) AS deadline
    FROM (SELECT *, unnest(generate_series(1, 14))::INT AS age_days FROM offers)
    WHERE created_timestamp IS NOT NULL
)
SELECT
    strftime(created_timestamp, '%Y-W%W') AS cohort_week,
    age_days,
    count(*) FILTER (deadline <= TIMESTAMP '2026-04-01') AS eligible,
    count(*) FILTER (deadline BETWEEN accepted_timestamp AND TIMESTAMP '2026-04-01') AS accepted,
    round_even(accepted / nullif(eligible, 0) * 100, 2) AS acceptance_rate_pct
FROM deadlines
GROUP BY cohort_week, age_days

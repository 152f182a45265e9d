WITH cohorts AS (
    SELECT
        strftime(created_timestamp, '%Y-W%W') AS cohort_week,
        count(*) AS total_offers,
        count(accepted_timestamp) AS accepted
    FROM offers
    WHERE created_timestamp IS NOT NULL
    GROUP BY cohort_week
),
paired AS (
    SELECT
        *,
        lag(cohort_week) OVER weeks AS previous_week,
        lag(total_offers) OVER weeks AS size_before,
        lag(accepted) OVER weeks AS accepted_before,
        (accepted + accepted_before) / (total_offers + size_before) AS pooled
    FROM cohorts
    WINDOW weeks AS (ORDER BY cohort_week)
)
SELECT
    cohort_week, total_offers, accepted, previous_week,
    accepted / total_offers - accepted_before / size_before AS difference,
    difference
        / nullif(sqrt(pooled * (1 - pooled) * (1 / total_offers + 1 / size_before)), 0) AS z_score,
    CASE
        WHEN previous_week IS NULL THEN NULL
        WHEN z_score > 1.96 THEN 'UP'
        WHEN z_score < -1.96 THEN 'DOWN'
        ELSE 'UNCHANGED'
    END AS verdict
FROM paired

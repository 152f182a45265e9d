WITH cohorts AS (
    SELECT
        strftime(created_timestamp, '%Y-W%W') AS cohort_week,
        count(*) AS total_offers,
        count(sent_timestamp) AS sent,
        count(viewed_timestamp) AS viewed,
        count(signed_timestamp) AS signed,
        count(accepted_timestamp) AS accepted
    FROM offers
    GROUP BY cohort_week
),
steps AS (
    SELECT
        cohort_week,
        unnest([1, 2, 3, 4]) AS step,
        unnest(['Sent', 'Viewed', 'Signed', 'Accepted']) AS stage,
        unnest([total_offers, sent, viewed, signed]) AS previous,
        unnest([sent, viewed, signed, accepted]) AS reached
    FROM cohorts
)
SELECT
    * EXCLUDE (step),
    round_even((previous - reached) / nullif(previous, 0) * 100, 2) AS dropoff_pct,
    row_number() OVER (
        PARTITION BY cohort_week ORDER BY dropoff_pct DESC NULLS LAST, step
    ) = 1 AS is_worst
FROM steps

SELECT
    strftime(created_timestamp, '%Y-W%W') AS cohort_week,
    count(*) AS total_offers,
    count(accepted_timestamp) AS accepted,
    round_even(accepted / nullif(total_offers, 0) * 100, 2) AS acceptance_rate_pct
FROM offers
GROUP BY cohort_week

SELECT
    created_timestamp::DATE AS day,
    count(*) AS offers_created,
    count(accepted_timestamp) AS offers_accepted,
    round_even(count(accepted_timestamp) / count(*) * 100, 2) AS acceptance_rate_pct
FROM offers
GROUP BY ALL

WITH daily AS (
    SELECT created_timestamp::DATE AS day, count(*) AS made, count(accepted_timestamp) AS won
    FROM offers
    WHERE created_timestamp IS NOT NULL
    GROUP BY ALL
),
low_days AS (
    SELECT today.*, sum(past.won) / sum(past.made) AS baseline
    FROM daily AS today
    JOIN daily AS past ON today.day - past.day BETWEEN 1 AND 14
    GROUP BY ALL
    HAVING 4 * today.won * sum(past.made) < 3 * today.made * sum(past.won)
)
SELECT
    min(day) AS first_day,
    max(day) AS last_day,
    count(*)::INT AS days,
    sum(made)::BIGINT AS offers_created,
    sum(won)::BIGINT AS offers_accepted,
    arg_min(baseline, day) AS baseline_rate
FROM (SELECT *, day - (row_number() OVER (ORDER BY day))::INT AS run FROM low_days)
GROUP BY run
HAVING count(*) >= 2

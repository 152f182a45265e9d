WITH stages AS (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS stage_order,
        unnest(['Created', 'Sent', 'Viewed', 'Signed', 'Accepted']) AS stage,
        unnest([
            count(*), count(sent_timestamp), count(viewed_timestamp),
            count(signed_timestamp), count(accepted_timestamp)
        ]) AS count
    FROM offers
)
SELECT
    stage,
    count,
    previous - count AS dropoff_from_prev,
    round_even((previous - count) / nullif(previous, 0) * 100, 2) AS dropoff_pct
FROM (SELECT *, lag(count) OVER (ORDER BY stage_order) AS previous FROM stages)

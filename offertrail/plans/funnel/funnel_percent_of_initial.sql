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
    'Offer ' || stage AS stage,
    count,
    round_even(count / nullif(initial, 0) * 100, 2) AS pct_of_initial
FROM (SELECT *, first(count) OVER (ORDER BY stage_order) AS initial FROM stages)

WITH dates AS (
    SELECT unnest([
        created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp, accepted_timestamp
    ])::DATE AS day
    FROM offers
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dates
),
standing AS (
    SELECT
        day,
        CASE
            WHEN accepted_timestamp::DATE <= day THEN 'Accepted'
            WHEN signed_timestamp::DATE <= day THEN 'Signed'
            WHEN viewed_timestamp::DATE <= day THEN 'Viewed'
            WHEN sent_timestamp::DATE <= day THEN 'Sent'
            ELSE 'Created'
        END AS stage
    FROM calendar
    JOIN offers ON day >= least(
        created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp, accepted_timestamp
    )::DATE
)
SELECT
    day,
    count(*) FILTER (stage = 'Created') AS at_created,
    count(*) FILTER (stage = 'Sent') AS at_sent,
    count(*) FILTER (stage = 'Viewed') AS at_viewed,
    count(*) FILTER (stage = 'Signed') AS at_signed,
    count(*) FILTER (stage = 'Accepted') AS at_accepted
FROM standing
GROUP BY day

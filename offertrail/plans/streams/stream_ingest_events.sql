SELECT DISTINCT
    *,
    event_timestamp::DATE AS event_day,
    CASE
        WHEN event_timestamp IS NULL THEN 'NO_TIME'
        WHEN event_name IN (
            'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted',
            'Interview Scheduled'
        ) THEN 'STORED'
        ELSE 'BAD_NAME'
    END AS outcome
FROM offer_events

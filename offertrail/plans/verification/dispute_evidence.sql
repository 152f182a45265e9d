WITH logged AS (
    SELECT DISTINCT
        *,
        event_name = 'Offer Signed' AND EXISTS (
            FROM offers
            WHERE offers.offer_id = offer_events.offer_id
                AND offers.candidate_id = offer_events.candidate_id
                AND signed_timestamp = event_timestamp
        ) AS confirms
    FROM offer_events
)
SELECT
    request_id,
    asked.offer_id,
    count(event_id) AS events,
    count(*) FILTER (event_name = 'Offer Viewed') AS views,
    max(event_timestamp) AS last_event_time,
    min(event_timestamp) FILTER (event_name = 'Offer Signed') AS first_signed_time,
    count(*) FILTER (confirms) > 0 AS signature_confirmed
FROM verify_requests AS asked
LEFT JOIN logged ON logged.offer_id = asked.offer_id AND event_timestamp <= requested_at
GROUP BY ALL

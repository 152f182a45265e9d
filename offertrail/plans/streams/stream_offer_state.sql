WITH stages AS (
    SELECT
        unnest([1, 2, 3, 4, 5, 6]) AS stage_order,
        unnest([
            'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted',
            'Interview Scheduled'
        ]) AS event_name
)
SELECT
    offer_id,
    min(candidate_id) AS candidate_id,
    min(event_timestamp) FILTER (event_name = 'Offer Created') AS created_timestamp,
    min(event_timestamp) FILTER (event_name = 'Offer Sent') AS sent_timestamp,
    min(event_timestamp) FILTER (event_name = 'Offer Viewed') AS viewed_timestamp,
    min(event_timestamp) FILTER (event_name = 'Offer Signed') AS signed_timestamp,
    min(event_timestamp) FILTER (event_name = 'Offer Accepted') AS accepted_timestamp,
    min(event_timestamp) FILTER (event_name = 'Interview Scheduled') AS interview_timestamp,
    arg_max(event_name, stage_order) AS furthest_stage
FROM offer_events
JOIN stages USING (event_name)
WHERE offer_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY offer_id

SELECT *, epoch(schedule_time - accepted_timestamp) / 3600 AS wait_hours
FROM interviews
LEFT JOIN LATERAL (
    SELECT offer_id, accepted_timestamp
    FROM offers
    WHERE offers.candidate_id = interviews.candidate_id AND accepted_timestamp <= schedule_time
    ORDER BY accepted_timestamp DESC, offer_id
    LIMIT 1
) ON true

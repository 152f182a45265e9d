SELECT
    offer_id,
    candidate_id,
    owner_id,
    count(DISTINCT event_id) AS events,
    min(event_timestamp) AS first_time,
    max(event_timestamp) AS last_time
FROM offer_events
ANTI JOIN offers USING (offer_id, candidate_id)
JOIN (SELECT offer_id, min(candidate_id) AS owner_id FROM offers GROUP BY ALL) USING (offer_id)
WHERE candidate_id IS NOT NULL
GROUP BY ALL

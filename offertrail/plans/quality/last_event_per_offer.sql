SELECT offer_id, max(event_timestamp) AS last_event_time
FROM offer_events
GROUP BY ALL

SELECT
    key_name,
    key_value,
    count(*) AS estimated_events,
    (SELECT count(*) FROM offer_events) AS total_events
FROM offer_events
UNPIVOT (key_value FOR key_name IN (candidate_id, offer_id))
GROUP BY key_name, key_value
HAVING count(*) * 1000 >= (SELECT count(*) FROM offer_events)

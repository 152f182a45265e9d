SELECT event_name, count(*) AS count
FROM offer_events
GROUP BY ALL

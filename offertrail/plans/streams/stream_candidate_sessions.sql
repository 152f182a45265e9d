WITH actions AS (
    SELECT
        *,
        event_timestamp > lag(event_timestamp) OVER own + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM offer_events)
    WHERE candidate_id IS NOT NULL AND event_timestamp IS NOT NULL
        AND event_name IN ('Offer Viewed', 'Offer Signed', 'Offer Accepted')
    WINDOW own AS (PARTITION BY candidate_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER own AS visit
    FROM actions
    WINDOW own AS (PARTITION BY candidate_id ORDER BY event_timestamp)
)
SELECT
    candidate_id,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    count(*) AS events,
    count(*) FILTER (event_name = 'Offer Viewed') AS views,
    bool_or(event_name = 'Offer Signed') AS signed
FROM numbered
GROUP BY candidate_id, visit

WITH offer_days AS (
    SELECT
        created_timestamp::DATE AS day,
        count(*) AS offer_rows,
        count(*) FILTER (
            offer_status IN ('Signed', 'Accepted') AND offer_hash IS NULL
        ) AS missing_hashes,
        count(accepted_timestamp) FILTER (signed_timestamp IS NULL) AS stage_order_violations
    FROM offers
    GROUP BY day
),
event_days AS (
    SELECT
        event_timestamp::DATE AS day,
        count(*) AS event_rows,
        count(*) FILTER (
            (candidate_id IN (SELECT candidate_id FROM candidates)) IS NOT TRUE
        ) AS orphan_events,
        count(*) - count(DISTINCT event_id) AS redelivered_events
    FROM offer_events
    GROUP BY day
)
SELECT
    day,
    coalesce(max(offer_rows), 0) AS offer_rows,
    coalesce(max(missing_hashes), 0) AS missing_hashes,
    coalesce(max(stage_order_violations), 0) AS stage_order_violations,
    coalesce(max(event_rows), 0) AS event_rows,
    coalesce(max(orphan_events), 0) AS orphan_events,
    coalesce(max(redelivered_events), 0) AS redelivered_events
FROM (FROM offer_days UNION ALL BY NAME FROM event_days)
GROUP BY day

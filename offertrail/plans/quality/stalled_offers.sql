WITH open_offers AS (
    SELECT
        offer_id,
        candidate_id,
        offer_status,
        greatest(
            created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp,
            (SELECT max(event_timestamp) FROM offer_events WHERE offer_id = offers.offer_id)
        ) AS last_activity
    FROM offers
    WHERE offer_status IN ('Created', 'Sent', 'Viewed', 'Signed') AND accepted_timestamp IS NULL
)
SELECT *, epoch(TIMESTAMP '2026-04-01' - last_activity) / 3600 AS idle_hours
FROM open_offers
WHERE last_activity IS NULL OR idle_hours > 24

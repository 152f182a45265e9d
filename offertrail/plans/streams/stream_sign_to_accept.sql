WITH signatures AS (
    SELECT offer_id, min(event_timestamp) AS signed_time
    FROM offer_events
    WHERE event_name = 'Offer Signed' AND offer_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY offer_id
),
pairs AS (
    SELECT
        *,
        (
            SELECT min(event_timestamp)
            FROM offer_events
            WHERE offer_id = signatures.offer_id
                AND event_name = 'Offer Accepted'
                AND event_timestamp >= signed_time
        ) AS accepted_time
    FROM signatures
)
SELECT
    *,
    CASE
        WHEN accepted_time <= signed_time + INTERVAL 4 HOUR THEN 'ON_TIME'
        WHEN accepted_time IS NOT NULL THEN 'LATE'
        WHEN signed_time + INTERVAL 4 HOUR < TIMESTAMP '2026-04-01' THEN 'OVERDUE'
        ELSE 'WAITING'
    END AS outcome
FROM pairs

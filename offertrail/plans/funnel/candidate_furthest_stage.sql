SELECT DISTINCT ON (candidate_id)
    candidate_id, full_name, email, offer_status,
    created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp, accepted_timestamp,
    ['Created', 'Sent', 'Viewed', 'Signed', 'Accepted'][furthest] AS furthest_stage
FROM (
    SELECT
        *,
        CASE
            WHEN accepted_timestamp IS NOT NULL THEN 5
            WHEN signed_timestamp IS NOT NULL THEN 4
            WHEN viewed_timestamp IS NOT NULL THEN 3
            WHEN sent_timestamp IS NOT NULL THEN 2
            ELSE 1
        END AS furthest
    FROM offers
)
JOIN candidates USING (candidate_id)
ORDER BY
    furthest DESC, created_timestamp DESC NULLS LAST, offer_id,
    full_name NULLS FIRST, email NULLS FIRST, offer_status NULLS FIRST,
    sent_timestamp NULLS FIRST, viewed_timestamp NULLS FIRST,
    signed_timestamp NULLS FIRST, accepted_timestamp NULLS FIRST

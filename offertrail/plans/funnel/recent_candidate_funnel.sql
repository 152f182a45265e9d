SELECT
    candidate_id, full_name, email, offer_status,
    created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp, accepted_timestamp
FROM offers
JOIN candidates USING (candidate_id)
ORDER BY
    created_timestamp DESC NULLS LAST, offer_id, candidate_id,
    full_name NULLS FIRST, email NULLS FIRST, offer_status NULLS FIRST,
    sent_timestamp NULLS FIRST, viewed_timestamp NULLS FIRST,
    signed_timestamp NULLS FIRST, accepted_timestamp NULLS FIRST
LIMIT 200

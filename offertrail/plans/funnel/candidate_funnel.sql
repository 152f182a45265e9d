SELECT candidate_id, full_name, offer_status, signed_timestamp, accepted_timestamp
FROM offers
JOIN candidates USING (candidate_id)

SELECT offer_id, candidate_id, offer_status, offer_hash, signed_timestamp
FROM offers
WHERE offer_status IN ('Signed', 'Accepted') AND offer_hash IS NULL

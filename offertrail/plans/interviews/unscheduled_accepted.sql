SELECT candidate_id, offer_id, accepted_timestamp
FROM offers
ANTI JOIN interviews USING (candidate_id)
WHERE accepted_timestamp IS NOT NULL

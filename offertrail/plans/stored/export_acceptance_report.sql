SELECT
    nullif(candidate_id, '') AS candidate_id,
    nullif(full_name, '') AS full_name,
    nullif(email, '') AS email,
    nullif(offer_status, '') AS offer_status,
    date_trunc('second', created_timestamp) AS created_timestamp,
    date_trunc('second', sent_timestamp) AS sent_timestamp,
    date_trunc('second', viewed_timestamp) AS viewed_timestamp,
    date_trunc('second', signed_timestamp) AS signed_timestamp,
    date_trunc('second', accepted_timestamp) AS accepted_timestamp
FROM offers
JOIN candidates USING (candidate_id)

SELECT
    table_name,
    nullif(candidate_id, '') AS candidate_id,
    nullif(full_name, '') AS full_name,
    nullif(email, '') AS email,
    nullif(status, '') AS status,
    date_trunc('second', created_at) AS created_at,
    nullif(offer_id, '') AS offer_id,
    nullif(offer_status, '') AS offer_status,
    nullif(offer_hash, '') AS offer_hash,
    date_trunc('second', created_timestamp) AS created_timestamp,
    date_trunc('second', sent_timestamp) AS sent_timestamp,
    date_trunc('second', viewed_timestamp) AS viewed_timestamp,
    date_trunc('second', signed_timestamp) AS signed_timestamp,
    date_trunc('second', accepted_timestamp) AS accepted_timestamp,
    nullif(event_id, '') AS event_id,
    nullif(event_name, '') AS event_name,
    date_trunc('second', event_timestamp) AS event_timestamp
FROM (
    SELECT 'candidates' AS table_name, * FROM candidates
    UNION ALL BY NAME
    SELECT 'offers' AS table_name, * FROM offers
    UNION ALL BY NAME
    SELECT 'offer_events' AS table_name, * FROM offer_events
)

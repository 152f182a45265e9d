WITH RECURSIVE addresses AS (
    SELECT DISTINCT candidate_id, lower(trim(email, ' ')) AS address
    FROM candidates
    WHERE regexp_full_match(address, '[^@]+@[^@]+')
),
reachable AS (
    SELECT candidate_id, candidate_id AS other_id FROM candidates
    UNION
    SELECT reachable.candidate_id, theirs.candidate_id
    FROM reachable
    JOIN addresses AS own ON own.candidate_id = reachable.other_id
    JOIN addresses AS theirs USING (address)
),
members AS (
    SELECT candidate_id, min(other_id) AS cluster_id, count(*) AS cluster_size
    FROM reachable
    GROUP BY candidate_id
)
FROM members
JOIN (
    SELECT cluster_id, count(DISTINCT offer_id) AS cluster_offers
    FROM members
    LEFT JOIN offers USING (candidate_id)
    GROUP BY cluster_id
) USING (cluster_id)

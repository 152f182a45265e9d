WITH sealed AS (
    SELECT
        *,
        sha256(concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None'), 'OFFER_V1'
        )) AS seal
    FROM offers
),
people AS (
    SELECT DISTINCT ON (candidate_id) candidate_id, full_name, email
    FROM candidates
    ORDER BY email NULLS LAST, full_name NULLS LAST
),
offered AS (
    SELECT
        candidate_id,
        count(DISTINCT offer_id) AS held,
        max(CASE
            WHEN accepted_timestamp IS NOT NULL THEN 5
            WHEN signed_timestamp IS NOT NULL THEN 4
            WHEN viewed_timestamp IS NOT NULL THEN 3
            WHEN sent_timestamp IS NOT NULL THEN 2
            ELSE 1
        END) AS furthest,
        CASE
            WHEN bool_or(offer_hash <> seal) THEN 'TAMPERED'
            WHEN count(offer_hash) > 0 THEN 'VERIFIED'
            ELSE 'UNSIGNED'
        END AS verdict
    FROM sealed
    GROUP BY candidate_id
)
SELECT
    people.*,
    coalesce(held, 0) AS offer_count,
    ['Created', 'Sent', 'Viewed', 'Signed', 'Accepted'][furthest] AS furthest_stage,
    coalesce(verdict, 'NO_OFFER') AS verification_status,
    (
        SELECT count(DISTINCT interview_id) FROM interviews WHERE candidate_id = people.candidate_id
    ) AS interview_count
FROM people
LEFT JOIN offered USING (candidate_id)

WITH people AS (
    SELECT
        candidate_id AS row_id,
        4 - list_count([full_name, email, status, created_at::TEXT]) AS null_fields,
        if(null_fields > 0, 'NULL_FIELD', NULL) AS fault
    FROM candidates
),
kept_people AS (SELECT row_id FROM people WHERE fault IS NULL),
proposals AS (
    SELECT
        offer_id AS row_id,
        8 - list_count([candidate_id, offer_status, offer_hash]) - list_count([
            created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp, accepted_timestamp
        ]),
        CASE
            WHEN candidate_id IS NULL OR offer_status IS NULL THEN 'NULL_FIELD'
            WHEN candidate_id NOT IN (FROM kept_people) THEN 'NO_CANDIDATE'
        END AS fault
    FROM offers
),
judged AS (
    SELECT 'candidates' AS table_name, * FROM people
    UNION ALL
    SELECT 'offers', * FROM proposals
    UNION ALL
    SELECT
        'interviews',
        interview_id,
        3 - list_count([candidate_id, schedule_time::TEXT, interview_status]),
        CASE
            WHEN candidate_id IS NULL OR interview_status IS NULL THEN 'NULL_FIELD'
            WHEN candidate_id NOT IN (FROM kept_people) THEN 'NO_CANDIDATE'
        END
    FROM interviews
    UNION ALL
    SELECT
        'offer_events',
        event_id,
        4 - list_count([candidate_id, offer_id, event_name, event_timestamp::TEXT]),
        CASE
            WHEN event_name IS NULL OR event_timestamp IS NULL THEN 'NULL_FIELD'
            WHEN candidate_id IS NOT NULL AND candidate_id NOT IN (FROM kept_people)
                THEN 'NO_CANDIDATE'
            WHEN offer_id IS NOT NULL
                AND offer_id NOT IN (SELECT row_id FROM proposals WHERE fault IS NULL)
                THEN 'NO_OFFER'
        END
    FROM offer_events
)
SELECT
    table_name,
    row_id,
    null_fields::INTEGER AS null_fields,
    coalesce(fault, if(
        row_number() OVER (PARTITION BY table_name, row_id, fault ORDER BY null_fields) = 1,
        'KEPT', 'REPEATED_KEY'
    )) AS outcome
FROM judged

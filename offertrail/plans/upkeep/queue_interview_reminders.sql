WITH bookings AS (
    SELECT interview_id, candidate_id, schedule_time, min(as_of) AS queued_at
    FROM interviews
    JOIN generate_series(TIMESTAMP '2026-04-01', TIMESTAMP '2026-04-03', INTERVAL 1 DAY) runs(as_of)
        ON schedule_time > as_of AND schedule_time <= as_of + INTERVAL 48 HOUR
    WHERE interview_status = 'Scheduled'
    GROUP BY ALL
),
contacts AS (
    SELECT
        candidate_id,
        min(trim(email, ' ')) FILTER (regexp_full_match(trim(email, ' '), '[^@]+@[^@]+')) AS email
    FROM candidates
    GROUP BY candidate_id
)
SELECT
    b.*,
    email,
    CASE
        WHEN c.candidate_id IS NULL THEN 'NO_CANDIDATE'
        WHEN email IS NULL THEN 'NO_ADDRESS'
        ELSE 'READY'
    END AS outcome
FROM bookings b LEFT JOIN contacts c ON b.candidate_id = c.candidate_id

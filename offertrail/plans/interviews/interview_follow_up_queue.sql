WITH stranded AS (
    SELECT
        candidate_id,
        count(DISTINCT interview_id) FILTER (interview_status = 'Cancelled') AS cancelled,
        count(DISTINCT interview_id) FILTER (interview_status = 'No-Show') AS no_shows,
        max(schedule_time) AS last_missed_time
    FROM interviews
    ANTI JOIN (
        FROM interviews
        WHERE interview_status = 'Completed'
            OR (interview_status = 'Scheduled' AND schedule_time >= TIMESTAMP '2026-04-01')
    ) USING (candidate_id)
    WHERE interview_status IN ('Cancelled', 'No-Show')
    GROUP BY candidate_id
)
SELECT stranded.*, max(accepted_timestamp) AS last_accepted_time
FROM stranded
JOIN offers USING (candidate_id)
WHERE accepted_timestamp IS NOT NULL
GROUP BY ALL

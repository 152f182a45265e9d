SELECT *, epoch(TIMESTAMP '2026-04-01' - schedule_time) / 3600 AS hours_since_start
FROM (
    SELECT DISTINCT ON (interview_id) interview_id, candidate_id, schedule_time
    FROM interviews
    ANTI JOIN (
        FROM interviews WHERE interview_status IN ('Completed', 'Cancelled', 'No-Show')
    ) USING (interview_id)
    WHERE interview_status = 'Scheduled'
    ORDER BY schedule_time DESC NULLS LAST, candidate_id DESC NULLS LAST
)
WHERE hours_since_start > 24

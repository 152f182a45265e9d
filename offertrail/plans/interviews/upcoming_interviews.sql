SELECT interview_id, full_name, email, schedule_time, interview_status
FROM interviews
JOIN candidates USING (candidate_id)
WHERE interview_status = 'Scheduled'
ORDER BY schedule_time NULLS FIRST, interview_id, full_name NULLS FIRST, email NULLS FIRST
LIMIT 100

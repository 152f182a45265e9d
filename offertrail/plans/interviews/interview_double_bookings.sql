WITH bookings AS (
    SELECT DISTINCT interview_id, candidate_id, schedule_time
    FROM interviews
    WHERE interview_status = 'Scheduled' AND interview_id IS NOT NULL
)
SELECT own.*, count(*) - 1 AS clashes
FROM bookings AS own
JOIN bookings AS other USING (candidate_id)
WHERE abs(epoch_us(own.schedule_time) - epoch_us(other.schedule_time)) < 3600000000
GROUP BY ALL
HAVING count(*) > 1

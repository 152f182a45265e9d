SELECT interview_status, count(*) AS count
FROM interviews
GROUP BY ALL

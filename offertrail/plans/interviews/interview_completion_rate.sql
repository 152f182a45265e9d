SELECT
    count(*) AS total_interviews,
    count(*) FILTER (interview_status = 'Completed') AS completed,
    round_even(completed / nullif(total_interviews, 0) * 100, 2) AS completion_rate_pct
FROM interviews

SELECT
    interview_status,
    count(*) AS count,
    round_even(count(*) / sum(count(*)) OVER () * 100, 2) AS share_pct
FROM interviews
GROUP BY interview_status

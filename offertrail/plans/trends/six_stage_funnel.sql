SELECT
    strftime(created_timestamp, '%Y-W%W') AS cohort_week,
    count(*) AS total_offers,
    count(sent_timestamp) AS sent,
    count(viewed_timestamp) AS viewed,
    count(signed_timestamp) AS signed,
    count(accepted_timestamp) AS accepted,
    count(accepted_timestamp) FILTER (
        candidate_id IN (SELECT candidate_id FROM interviews)
    ) AS interview_scheduled,
    count(accepted_timestamp) FILTER (
        candidate_id IN (SELECT candidate_id FROM interviews WHERE interview_status = 'Completed')
    ) AS interview_completed,
    round_even(interview_scheduled / nullif(accepted, 0) * 100, 2) AS scheduling_rate_pct
FROM offers
GROUP BY cohort_week

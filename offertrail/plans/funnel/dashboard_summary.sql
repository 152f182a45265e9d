WITH counts AS (
    SELECT
        count(*) AS total_offers,
        count(sent_timestamp) AS sent,
        count(viewed_timestamp) AS viewed,
        count(signed_timestamp) AS signed,
        count(accepted_timestamp) AS accepted
    FROM offers
),
health AS (
    SELECT
        CASE
            WHEN max(event_timestamp) IS NULL THEN 'FAIL'
            WHEN max(event_timestamp) >= TIMESTAMP '2026-04-01' - INTERVAL 24 HOUR THEN 'PASS'
            ELSE 'STALE'
        END AS freshness
    FROM offer_events
),
findings AS (
    SELECT 1 FROM health WHERE freshness <> 'PASS'
    UNION ALL
    SELECT 1 FROM offers GROUP BY candidate_id HAVING count(*) > 1
    UNION ALL
    SELECT 1 FROM offers WHERE offer_status IN ('Signed', 'Accepted') AND offer_hash IS NULL
    UNION ALL
    SELECT 1 FROM offers WHERE accepted_timestamp IS NOT NULL AND signed_timestamp IS NULL
    UNION ALL
    SELECT 1 FROM offer_events ANTI JOIN candidates USING (candidate_id)
)
SELECT
    *,
    coalesce(round_even(sent / nullif(total_offers, 0) * 100, 2), 0) AS send_rate_pct,
    coalesce(round_even(viewed / nullif(sent, 0) * 100, 2), 0) AS view_rate_pct,
    coalesce(round_even(signed / nullif(viewed, 0) * 100, 2), 0) AS sign_rate_pct,
    coalesce(round_even(accepted / nullif(signed, 0) * 100, 2), 0) AS acceptance_rate_pct,
    coalesce(round_even(accepted / nullif(total_offers, 0) * 100, 2), 0)
        AS overall_offer_to_acceptance_pct,
    (SELECT count(*) FROM interviews WHERE interview_status = 'Scheduled') AS interviews_scheduled,
    (SELECT count(*) FROM interviews WHERE interview_status = 'Completed') AS interviews_completed,
    (SELECT count(*) FROM interviews WHERE interview_status = 'Cancelled') AS interviews_cancelled,
    (SELECT count(*) FROM interviews WHERE interview_status = 'No-Show') AS interviews_no_show,
    if(EXISTS (FROM findings), 'ATTENTION_NEEDED', 'PASS') AS data_quality_status,
    (SELECT freshness FROM health) AS freshness_status,
    TIMESTAMP '2026-04-01' AS generated_at
FROM counts

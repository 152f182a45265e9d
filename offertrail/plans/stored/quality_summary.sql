WITH findings AS (
    SELECT
        (
            SELECT count(*) FROM (SELECT 1 FROM offers GROUP BY candidate_id HAVING count(*) > 1)
        ) AS duplicate_candidates_flagged,
        (
            SELECT count(*)
            FROM offers
            WHERE offer_status IN ('Signed', 'Accepted') AND offer_hash IS NULL
        ) AS null_hash_signed_offers_flagged,
        (SELECT count(*) FROM offer_events) AS total_events,
        (SELECT max(event_timestamp) FROM offer_events) AS last_event_time,
        (
            SELECT count(*) FROM offer_events ANTI JOIN candidates USING (candidate_id)
        ) AS orphan_events,
        (
            SELECT count(accepted_timestamp) FROM offers WHERE signed_timestamp IS NULL
        ) AS stage_order_violations,
        TIMESTAMP '2026-04-01' AS as_of
)
SELECT
    duplicate_candidates_flagged,
    null_hash_signed_offers_flagged,
    total_events,
    last_event_time,
    round_even(epoch(as_of - last_event_time) / 3600, 2) AS age_hours,
    CASE
        WHEN last_event_time IS NULL THEN 'FAIL'
        WHEN epoch(as_of - last_event_time) <= 24 * 3600 THEN 'PASS'
        ELSE 'STALE'
    END AS freshness_status,
    orphan_events,
    stage_order_violations,
    if(orphan_events + stage_order_violations = 0, 'PASS', 'FAIL') AS integrity_status,
    CASE
        WHEN duplicate_candidates_flagged + null_hash_signed_offers_flagged = 0
            AND freshness_status = 'PASS' AND integrity_status = 'PASS' THEN 'PASS'
        ELSE 'ATTENTION_NEEDED'
    END AS overall_status
FROM findings

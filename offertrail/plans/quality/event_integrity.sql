SELECT *, if(orphan_events + stage_order_violations = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT
        (
            SELECT count(*) FROM offer_events ANTI JOIN candidates USING (candidate_id)
        ) AS orphan_events,
        (
            SELECT count(accepted_timestamp) FROM offers WHERE signed_timestamp IS NULL
        ) AS stage_order_violations
)

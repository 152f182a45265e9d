WITH current_offers AS (
    FROM offers ANTI JOIN offer_changes USING (offer_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at)
    FROM offer_changes
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT
    created_timestamp::DATE AS day,
    count(*) AS offers_created,
    count(accepted_timestamp) AS offers_accepted,
    round_even(count(accepted_timestamp) / count(*) * 100, 2) AS acceptance_rate_pct
FROM current_offers
GROUP BY ALL

SELECT count(accepted_timestamp) AS stage_order_violations
FROM offers
WHERE signed_timestamp IS NULL

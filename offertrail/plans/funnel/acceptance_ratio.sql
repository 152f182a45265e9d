SELECT
    count(signed_timestamp) AS signed,
    count(accepted_timestamp) AS accepted,
    accepted / nullif(signed, 0) AS acceptance_rate
FROM offers

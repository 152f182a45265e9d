WITH counts AS (
    SELECT
        count(*) AS total_offers,
        count(sent_timestamp) AS sent,
        count(viewed_timestamp) AS viewed,
        count(signed_timestamp) AS signed,
        count(accepted_timestamp) AS accepted
    FROM offers
)
SELECT
    coalesce(round_even(sent / nullif(total_offers, 0) * 100, 2), 0) AS send_rate_pct,
    coalesce(round_even(viewed / nullif(sent, 0) * 100, 2), 0) AS view_rate_pct,
    coalesce(round_even(signed / nullif(viewed, 0) * 100, 2), 0) AS sign_rate_pct,
    coalesce(round_even(accepted / nullif(signed, 0) * 100, 2), 0) AS acceptance_rate_pct,
    coalesce(round_even(accepted / nullif(total_offers, 0) * 100, 2), 0)
        AS overall_offer_to_acceptance_pct
FROM counts

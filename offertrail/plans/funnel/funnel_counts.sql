SELECT
    count(*) AS total_offers,
    count(sent_timestamp) AS sent,
    count(viewed_timestamp) AS viewed,
    count(signed_timestamp) AS signed,
    count(accepted_timestamp) AS accepted
FROM offers

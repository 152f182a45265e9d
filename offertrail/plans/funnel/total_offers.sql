SELECT count(*) AS total_offers, count(*) > 0 AS has_data
FROM offers

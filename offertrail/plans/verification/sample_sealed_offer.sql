SELECT min(offer_id) AS offer_id
FROM offers
WHERE offer_hash IS NOT NULL
HAVING count(*) > 0

FROM (SELECT candidate_id, count(*) AS offer_count FROM offers GROUP BY ALL)
WHERE offer_count > 1

SELECT
    'offers' AS child_table,
    'candidate_id' AS child_column,
    'candidates' AS parent_table,
    count(candidate_id) AS violations
FROM offers ANTI JOIN candidates USING (candidate_id)
UNION ALL
SELECT 'interviews', 'candidate_id', 'candidates', count(candidate_id)
FROM interviews ANTI JOIN candidates USING (candidate_id)
UNION ALL
SELECT 'offer_events', 'candidate_id', 'candidates', count(candidate_id)
FROM offer_events ANTI JOIN candidates USING (candidate_id)
UNION ALL
SELECT 'offer_events', 'offer_id', 'offers', count(offer_id)
FROM offer_events ANTI JOIN offers USING (offer_id)

SELECT count(*) AS orphan_events
FROM offer_events
ANTI JOIN candidates USING (candidate_id)

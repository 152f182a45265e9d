FROM (
    SELECT
        *,
        (candidate_id IN (SELECT candidate_id FROM candidates)) IS NOT TRUE AS no_candidate,
        (offer_id IN (SELECT offer_id FROM offers)) IS NOT TRUE AS no_offer
    FROM offer_events
)
WHERE no_candidate OR no_offer

WITH rated AS (
    SELECT
        *,
        EXISTS (FROM offer_events WHERE offer_id = offers.offer_id) AS is_logged,
        list_count([
            created_timestamp, sent_timestamp, viewed_timestamp,
            signed_timestamp, accepted_timestamp
        ]) AS stage_times
    FROM offers
    WHERE candidate_id IS NOT NULL AND created_timestamp IS NOT NULL
)
SELECT
    candidate_id,
    created_timestamp,
    first(offer_id ORDER BY is_logged DESC, stage_times DESC, offer_id) AS kept_offer_id,
    count(*) - 1 AS removed_rows,
    count(DISTINCT offer_id) - 1 AS removed_ids
FROM rated
GROUP BY ALL
HAVING count(*) > 1

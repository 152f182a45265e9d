WITH saves AS (
    SELECT
        *,
        sha256(concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None'), 'OFFER_V1'
        )) AS seal
    FROM offer_changes
),
saved AS (
    SELECT
        change_id, offer_id, changed_at,
        coalesce(offer_hash = seal, false) AS still_verifies,
        unnest([
            'candidate_id', 'offer_hash', 'created_timestamp', 'sent_timestamp',
            'viewed_timestamp', 'signed_timestamp', 'accepted_timestamp'
        ]) AS field,
        unnest([
            candidate_id, offer_hash, created_timestamp::TEXT, sent_timestamp::TEXT,
            viewed_timestamp::TEXT, signed_timestamp::TEXT, accepted_timestamp::TEXT
        ]) AS value
    FROM saves
),
settled AS (
    SELECT
        offer_id,
        unnest([
            'candidate_id', 'offer_hash', 'created_timestamp', 'sent_timestamp',
            'viewed_timestamp', 'signed_timestamp', 'accepted_timestamp'
        ]) AS field,
        unnest([
            candidate_id, offer_hash, created_timestamp::TEXT, sent_timestamp::TEXT,
            viewed_timestamp::TEXT, signed_timestamp::TEXT, accepted_timestamp::TEXT
        ]) AS value
    FROM offers
    WHERE signed_timestamp IS NOT NULL
)
SELECT change_id, field, offer_id, changed_at, still_verifies
FROM saved
JOIN settled USING (offer_id, field)
WHERE settled.value IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (saved.value = settled.value) = 0

WITH sealed AS (
    SELECT
        *,
        sha256(concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None'), 'OFFER_V1'
        )) AS seal
    FROM offers
),
screened AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(count(*) OVER (PARTITION BY offer_id) > 1, 'REPEATED_ID', NULL),
            if(candidate_id IN (SELECT candidate_id FROM candidates), NULL, 'NO_CANDIDATE'),
            if(offer_status IN (
                'Created', 'Sent', 'Viewed', 'Signed', 'Accepted', 'Declined', 'Expired'
            ), NULL, 'BAD_STATUS'),
            if(offer_status IN ('Signed', 'Accepted') AND offer_hash IS NULL, 'MISSING_HASH', NULL),
            if(offer_hash <> seal, 'TAMPERED', NULL),
            if(
                accepted_timestamp IS NOT NULL AND signed_timestamp IS NULL,
                'ACCEPTED_UNSIGNED', NULL
            )
        ) AS failed
    FROM sealed
)
SELECT
    offer_id, candidate_id, offer_status,
    if(failed = '', 'TRUSTED', 'QUARANTINE') AS destination,
    nullif(failed, '') AS reasons
FROM screened

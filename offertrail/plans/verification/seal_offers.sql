SELECT
    * EXCLUDE (seal) REPLACE (
        coalesce(offer_hash, if(signed_timestamp IS NOT NULL, seal, NULL)) AS offer_hash
    ),
    sealed.offer_hash IS NULL AND signed_timestamp IS NOT NULL AS newly_sealed
FROM (
    SELECT
        *,
        sha256(concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None'), 'OFFER_V1'
        )) AS seal
    FROM offers
) AS sealed

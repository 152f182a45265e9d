WITH identities AS (
    SELECT
        *,
        concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None')
        ) AS identity,
        coalesce(offer_hash = sha256(identity || '|OFFER_V1'), false) AS resealed,
        sha256(identity || '|OFFER_V2') AS new_seal
    FROM offers
)
SELECT
    * EXCLUDE (identity, new_seal) REPLACE (if(resealed, new_seal, offer_hash) AS offer_hash),
    i.offer_hash AS old_hash,
    CASE
        WHEN i.offer_hash IS NULL THEN 'UNSIGNED'
        WHEN resealed OR i.offer_hash = new_seal THEN 'VERIFIED'
        ELSE 'TAMPERED'
    END AS status
FROM identities AS i

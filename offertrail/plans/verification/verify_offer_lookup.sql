WITH sealed AS (
    SELECT
        *,
        sha256(concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None'), 'OFFER_V1'
        )) AS seal
    FROM offers
)
SELECT
    request_id,
    offer_id,
    CASE
        WHEN seal IS NULL THEN 'NOT_FOUND'
        WHEN offer_hash IS NULL THEN 'UNSIGNED'
        WHEN offer_hash = seal THEN 'VERIFIED'
        ELSE 'TAMPERED'
    END AS status,
    offer_hash AS stored_hash,
    if(offer_hash IS NULL, NULL, seal) AS recomputed_hash,
    if(status = 'UNSIGNED', 'Offer was never signed.', NULL) AS reason
FROM verify_requests
LEFT JOIN sealed USING (offer_id)

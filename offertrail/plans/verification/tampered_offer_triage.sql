WITH sealed AS (
    SELECT
        *,
        sha256(concat_ws(
            '|', coalesce(candidate_id, 'None'), coalesce(offer_id, 'None'),
            coalesce(strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None'), 'OFFER_V1'
        )) AS seal
    FROM offers
),
tampered AS (
    SELECT
        offer_id,
        candidate_id,
        offer_hash,
        (
            SELECT min(other.offer_id)
            FROM sealed AS other
            WHERE other.seal = own.offer_hash AND other.offer_id <> own.offer_id
        ) AS copied_from,
        (
            SELECT min(logged.candidate_id)
            FROM offer_events AS logged
            WHERE logged.offer_id = own.offer_id AND own.offer_hash = sha256(
                logged.candidate_id || '|' || own.offer_id || '|'
                || coalesce(strftime(own.created_timestamp, '%Y-%m-%dT%H:%M:%S'), 'None')
                || '|OFFER_V1'
            )
        ) AS taken_from
    FROM sealed AS own
    WHERE offer_hash <> seal
)
SELECT
    offer_id, candidate_id, offer_hash,
    CASE
        WHEN NOT regexp_full_match(offer_hash, '[0-9a-f]{64}') THEN 'MALFORMED'
        WHEN copied_from IS NOT NULL THEN 'COPIED'
        WHEN taken_from IS NOT NULL THEN 'REASSIGNED'
        ELSE 'UNEXPLAINED'
    END AS cause,
    coalesce(copied_from, taken_from) AS original_id
FROM tampered

WITH unanswered AS (
    SELECT *, lower(trim(offer_id, ' ')) AS typed
    FROM verify_requests
    ANTI JOIN offers USING (offer_id)
),
known AS (
    SELECT DISTINCT offer_id AS meant_offer_id, lower(trim(offer_id, ' ')) AS plain FROM offers
)
SELECT
    request_id,
    offer_id,
    meant_offer_id,
    if(typed = plain, 'CASE_OR_PADDING', 'PASTED_TEXT') AS slip
FROM unanswered
JOIN known ON contains(typed, plain)
WHERE typed = plain OR regexp_full_match(plain, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')

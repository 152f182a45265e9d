WITH steps AS (
    SELECT
        offer_id,
        unnest(['Sent', 'Viewed', 'Signed', 'Accepted']) AS stage,
        unnest([created_timestamp, sent_timestamp, viewed_timestamp, signed_timestamp]) AS earlier,
        unnest([sent_timestamp, viewed_timestamp, signed_timestamp, accepted_timestamp]) AS later
    FROM offers
)
SELECT offer_id, stage, if(earlier IS NULL, 'MISSING_PREDECESSOR', 'OUT_OF_ORDER') AS violation
FROM steps
WHERE later IS NOT NULL AND (earlier IS NULL OR earlier > later)

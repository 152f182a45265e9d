WITH marked AS (
    SELECT
        *,
        row_number() OVER saves = 1
            OR offer_status IS DISTINCT FROM lag(offer_status) OVER saves AS opens
    FROM (SELECT DISTINCT * FROM offer_changes)
    WINDOW saves AS (PARTITION BY offer_id ORDER BY changed_at, change_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER saves AS version
    FROM marked
    WINDOW saves AS (PARTITION BY offer_id ORDER BY changed_at, change_id)
)
SELECT
    offer_id,
    version,
    offer_status,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY offer_id ORDER BY version) AS valid_to,
    count(*) AS changes
FROM numbered
GROUP BY offer_id, version, offer_status

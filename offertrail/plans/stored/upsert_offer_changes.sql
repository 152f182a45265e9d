FROM offers ANTI JOIN offer_changes USING (offer_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at)
FROM offer_changes
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY changed_at DESC, change_id DESC) = 1

SELECT 'candidates' AS table_name, * FROM candidates
UNION ALL BY NAME
SELECT 'offers' AS table_name, * FROM offers
UNION ALL BY NAME
SELECT 'interviews' AS table_name, * FROM interviews
UNION ALL BY NAME
SELECT 'offer_events' AS table_name, * FROM offer_events

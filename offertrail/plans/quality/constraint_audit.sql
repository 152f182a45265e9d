WITH cells AS (
    FROM (SELECT 'candidates' AS table_name, COLUMNS(*)::TEXT FROM candidates)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (candidate_id, full_name, email, status, created_at)
    )
    UNION ALL
    FROM (SELECT 'offers', offer_id, candidate_id, offer_status FROM offers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (offer_id, candidate_id, offer_status))
    UNION ALL
    FROM (SELECT 'interviews', interview_id, candidate_id, interview_status FROM interviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (interview_id, candidate_id, interview_status))
    UNION ALL
    FROM (SELECT 'offer_events', COLUMNS('^event_')::TEXT FROM offer_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (event_id, event_name, event_timestamp))
),
unique_columns (table_name, column_name, rule) AS (
    VALUES
        ('candidates', 'candidate_id', 'PRIMARY_KEY'),
        ('offers', 'offer_id', 'PRIMARY_KEY'),
        ('interviews', 'interview_id', 'PRIMARY_KEY'),
        ('offer_events', 'event_id', 'PRIMARY_KEY'),
        ('candidates', 'email', 'UNIQUE')
),
value_lists (table_name, column_name, allowed) AS (
    VALUES
        ('candidates', 'status', ['Active', 'Inactive']),
        ('offers', 'offer_status', [
            'Created', 'Sent', 'Viewed', 'Signed', 'Accepted', 'Declined', 'Expired'
        ]),
        ('interviews', 'interview_status', ['Scheduled', 'Completed', 'Cancelled', 'No-Show']),
        ('offer_events', 'event_name', [
            'Offer Created', 'Offer Sent', 'Offer Viewed', 'Offer Signed', 'Offer Accepted',
            'Interview Scheduled'
        ])
),
required AS (
    SELECT table_name, column_name FROM unique_columns
    UNION ALL
    SELECT table_name, column_name FROM value_lists
    UNION ALL
    VALUES
        ('candidates', 'full_name'),
        ('candidates', 'created_at'),
        ('offers', 'candidate_id'),
        ('interviews', 'candidate_id'),
        ('offer_events', 'event_timestamp')
)
SELECT table_name, column_name, rule, count(value) - count(DISTINCT value) AS violations
FROM unique_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'ALLOWED_VALUES', count(*) FILTER (NOT contains(allowed, value))
FROM value_lists LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'NOT_NULL', count(cells.column_name) - count(value)
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT
    'offers', 'candidate_id,offer_id', 'UNIQUE',
    count(*) - count(DISTINCT (candidate_id, offer_id))
FROM offers
WHERE candidate_id IS NOT NULL AND offer_id IS NOT NULL

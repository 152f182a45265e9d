WITH counted AS (
    SELECT
        'candidates' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM candidates
    UNION ALL BY NAME
    SELECT
        'offers' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM offers
    UNION ALL BY NAME
    SELECT
        'interviews' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM interviews
    UNION ALL BY NAME
    SELECT
        'offer_events' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM offer_events
)
SELECT
    table_name,
    column_name,
    counts[1] AS row_count,
    counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)

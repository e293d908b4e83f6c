WITH
fed AS (SELECT DISTINCT * FROM change_feed WHERE eid IS NOT NULL),
stored AS (
    SELECT 'agency_events' AS source_table, * FROM agency_events
    UNION ALL BY NAME SELECT 'locations' AS source_table, * FROM locations
    UNION ALL BY NAME SELECT 'comment_lines' AS source_table, * FROM comment_lines
    UNION ALL BY NAME SELECT 'unit_history' AS source_table, * FROM unit_history
    UNION ALL BY NAME
    SELECT * FROM fed JOIN (
        VALUES ('agency', 'agency_events'), ('location', 'locations'), ('comment', 'comment_lines'),
            ('unit', 'unit_history')
    ) AS kinds(kind, source_table) USING (kind)
),
judged AS (
    SELECT
        source_table, eid, seq, arrived_at,
        source_table = 'agency_events' AS is_call,
        coalesce(IF(is_call, open_and_curent, curent) = 'T', false) AS flagged,
        coalesce(NOT is_call OR (num_1 != '' AND ad_ts != ''), false) AS keyed,
        first_value(seq) OVER (
            PARTITION BY source_table, eid, IF(is_call, num_1, ''), IF(is_call, ad_ts, '')
            ORDER BY seq IS NULL, arrived_at DESC, seq DESC
        ) IS DISTINCT FROM seq AND keyed AS replaced
    FROM stored
)
SELECT * EXCLUDE (versioned) FROM (
    SELECT
        source_table, eid, source_table IN ('agency_events', 'locations') AS versioned,
        count(*) AS row_count,
        count(seq) AS rows_added,
        IF(versioned, count(*) FILTER (flagged AND replaced), NULL) AS flags_cleared,
        IF(versioned, count(*) FILTER (flagged AND NOT replaced), NULL) AS current_rows,
        IF(versioned, max(arrived_at) FILTER (flagged AND NOT replaced), NULL) AS current_arrived_at
    FROM judged
    GROUP BY source_table, eid
)

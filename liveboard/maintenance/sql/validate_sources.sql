SELECT source_table, verdict, count(*) AS row_count
FROM (
    SELECT
        'agency_events',
        CASE WHEN eid IS NULL OR num_1 IS NULL OR ag_id IS NULL THEN 'missing_key'
             WHEN called_at IS NULL THEN 'bad_time'
             WHEN open_and_curent IN ('T', 'F') THEN 'ok' ELSE 'bad_flag' END
    FROM $agency_rows
    UNION ALL SELECT
        'locations',
        CASE WHEN eid IS NULL THEN 'missing_key' WHEN curent IN ('T', 'F') THEN 'ok' ELSE 'bad_flag' END
    FROM $location_rows
    UNION ALL SELECT
        'comment_lines',
        CASE WHEN eid IS NULL THEN 'missing_key' WHEN written_at IS NULL THEN 'bad_time' ELSE 'ok' END
    FROM $line_rows
    UNION ALL SELECT
        'unit_history',
        CASE WHEN eid IS NULL OR num_1 IS NULL OR ag_id IS NULL THEN 'missing_key'
             WHEN status_at IS NULL THEN 'bad_time' ELSE 'ok' END
    FROM $unit_rows
) AS verdicts(source_table, verdict)
GROUP BY ALL

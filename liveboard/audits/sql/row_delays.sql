-- The exact delay of every row, against which the estimated quantiles are checked.
SELECT source_table, date_diff('second', own_time, date_trunc('second', arrived_at)) AS delay
FROM (
    SELECT 'agency_events', updated_at, arrived_at FROM $agency_rows
    UNION ALL SELECT 'comment_lines', written_at, arrived_at FROM $line_rows
    UNION ALL SELECT 'unit_history', status_at, arrived_at FROM $unit_rows
) AS timed(source_table, own_time, arrived_at)
WHERE own_time IS NOT NULL

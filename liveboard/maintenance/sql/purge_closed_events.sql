WITH finished AS (
    SELECT eid AS finished_eid FROM $latest_calls
    GROUP BY eid
    HAVING count(closed_at) = count(*) AND max(closed_at) < TIMESTAMP '2024-01-01 10:00:00'
)
SELECT
    source_table,
    count(finished_eid) AS rows_deleted,
    count(arrived_at) - count(finished_eid) AS rows_kept,
    count(DISTINCT finished_eid) AS events_deleted
FROM $source_names
LEFT JOIN $all_source_rows USING (source_table)
LEFT JOIN finished ON finished_eid = eid
GROUP BY source_table

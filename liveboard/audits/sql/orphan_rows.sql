SELECT
    source_table, eid, count(*) AS orphans,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM (
    SELECT 'locations', eid, arrived_at FROM locations ANTI JOIN agency_events USING (eid)
    UNION ALL
    SELECT 'comment_lines', eid, arrived_at FROM comment_lines ANTI JOIN agency_events USING (eid)
    UNION ALL
    SELECT 'unit_history', eid, arrived_at FROM $unit_rows ANTI JOIN agency_events USING (eid, num_1, ag_id)
) AS lost(source_table, eid, arrived_at)
GROUP BY ALL

SELECT
    CASE WHEN eid IS NULL THEN 'quarantine'
         WHEN kind = 'agency' THEN 'agency_events'
         WHEN kind = 'location' THEN 'locations'
         WHEN kind = 'comment' THEN 'comment_lines'
         WHEN kind = 'unit' THEN 'unit_history'
         ELSE 'quarantine' END AS destination,
    count(DISTINCT seq) AS records,
    count(DISTINCT eid) AS events,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM change_feed
GROUP BY destination

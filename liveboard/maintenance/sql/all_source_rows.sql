SELECT 'agency_events' AS source_table, * FROM agency_events
UNION ALL BY NAME SELECT 'locations' AS source_table, * FROM locations
UNION ALL BY NAME SELECT 'comment_lines' AS source_table, * FROM comment_lines
UNION ALL BY NAME SELECT 'unit_history' AS source_table, * FROM unit_history

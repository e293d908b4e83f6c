SELECT unnest(['agency_events', 'locations', 'comment_lines', 'unit_history']) AS source_table

SELECT * FROM agency_events UNION ALL SELECT * FROM $stage_truncate

SELECT DISTINCT * EXCLUDE (arrived_at) FROM agency_events

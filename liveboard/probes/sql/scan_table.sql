SELECT * FROM agency_events

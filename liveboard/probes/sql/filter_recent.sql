SELECT * FROM agency_events WHERE ad_ts > '20240101115200'

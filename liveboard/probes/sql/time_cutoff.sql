SELECT
    eid, num_1, ad_ts, arrived_at,
    arrived_at - INTERVAL 8 MINUTE AS call_cutoff,
    arrived_at - INTERVAL 20 MINUTE AS unit_cutoff,
    arrived_at - INTERVAL 2 HOUR AS retention_cutoff
FROM agency_events

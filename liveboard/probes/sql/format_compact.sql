SELECT eid, num_1, ad_ts, udts, strftime(arrived_at, '%Y%m%d%H%M%S') AS arrived_ts FROM agency_events

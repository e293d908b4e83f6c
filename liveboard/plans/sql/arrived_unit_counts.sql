SELECT DISTINCT eid, num_1, ag_id, ad_ts, unit_count
FROM $agency_rows JOIN $arrived_units USING (eid, num_1, ag_id)
WHERE open_and_curent = 'T' AND ad_ts > '20240101114000'

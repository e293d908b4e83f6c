SELECT DISTINCT eid, num_1, ag_id, ad_ts FROM $agency_rows WHERE open_and_curent = 'T'

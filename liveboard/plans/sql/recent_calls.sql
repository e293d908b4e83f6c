SELECT DISTINCT
    eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1,
    estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz
FROM $agency_rows JOIN $location_rows USING (eid)
WHERE open_and_curent = 'T' AND curent = 'T' AND ad_ts > '20240101115200'

SELECT eid, num_1, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, esz, open_and_curent, arrived_at
FROM change_feed
WHERE kind = 'agency'

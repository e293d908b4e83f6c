WITH calls AS (SELECT eid, num_1, ad_ts, ag_id, tycod, sub_tycod, udts, xdts, esz FROM $latest_calls),
shown AS $board_rows
SELECT * FROM shown ANTI JOIN calls USING (eid, num_1, ad_ts)
UNION ALL BY NAME
SELECT calls.*, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, comments, unit_count
FROM calls LEFT JOIN shown USING (eid, num_1, ad_ts)

-- The board after the upsert. Each row that was there before has its former values in "old".
WITH calls AS $mergeable_calls, old AS $board_rows
SELECT calls.*, old.comments, old.unit_count, CASE WHEN old.eid IS NOT NULL THEN old END AS old
FROM calls LEFT JOIN old ON (old.eid = calls.eid AND old.num_1 = calls.num_1 AND old.ad_ts = calls.ad_ts)
UNION ALL BY NAME
SELECT *, old AS old FROM old ANTI JOIN calls USING (eid, num_1, ad_ts)

SELECT shown.* REPLACE (coalesce(fresh.unit_count, shown.unit_count) AS unit_count)
FROM $board_rows AS shown LEFT JOIN $arrived_unit_counts AS fresh USING (eid, num_1, ad_ts, ag_id)

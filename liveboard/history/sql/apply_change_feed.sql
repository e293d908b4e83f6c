WITH stored AS (SELECT * EXCLUDE (called_at, closed_at) FROM $latest_calls),
newest AS (
    SELECT eid, num_1, ad_ts, ag_id, tycod, sub_tycod, udts, xdts, esz,
        nullif(open_and_curent, '') AS open_and_curent, arrived_at
    FROM $feed_rows
    WHERE kind = 'agency' AND eid IS NOT NULL AND num_1 IS NOT NULL AND ad_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY eid, num_1, ad_ts ORDER BY arrived_at DESC, seq DESC) = 1
)
SELECT *, 'kept' AS change_type FROM stored ANTI JOIN newest USING (eid, num_1, ad_ts)
UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN stored USING (eid, num_1, ad_ts)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN stored USING (eid, num_1, ad_ts)

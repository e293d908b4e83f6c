WITH agency_events AS (FROM main.agency_events WHERE arrived_at <= TIMESTAMP '2024-01-01 12:00:00')
SELECT *
FROM $board_rows ANTI JOIN (FROM $latest_calls WHERE xdts IS NOT NULL) USING (eid, num_1, ad_ts)

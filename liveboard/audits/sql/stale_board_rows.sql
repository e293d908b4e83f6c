SELECT *
FROM (
    SELECT
        eid, num_1, ad_ts,
        CASE WHEN latest.arrived_at IS NULL THEN 'unknown_call'
             WHEN latest.xdts IS NOT NULL AND shown.xdts IS NULL THEN 'closed'
             WHEN latest.ag_id IS DISTINCT FROM shown.ag_id
                 OR latest.tycod IS DISTINCT FROM shown.tycod
                 OR latest.sub_tycod IS DISTINCT FROM shown.sub_tycod
                 OR latest.esz IS DISTINCT FROM shown.esz THEN 'details'
             WHEN coalesce(shown.unit_count, 0) <> coalesce(units.unit_count, 0) THEN 'unit_count'
        END AS finding,
        shown.unit_count,
        coalesce(units.unit_count, 0) AS source_units
    FROM $board_rows AS shown
    LEFT JOIN $arrived_units AS units USING (eid, num_1, ag_id)
    LEFT JOIN $latest_calls AS latest USING (eid, num_1, ad_ts)
)
WHERE finding IS NOT NULL

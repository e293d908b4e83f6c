WITH addresses AS (
    SELECT * FROM $location_rows
    WHERE curent = 'T'
    QUALIFY row_number() OVER (
        PARTITION BY eid ORDER BY arrived_at DESC, estnum DESC, edirpre DESC, efeanme DESC, efeatyp DESC
    ) = 1
)
SELECT
    eid, num_1, ad_ts, ag_id, tycod, called_at, closed_at,
    estnum, edirpre, efeanme, efeatyp, comments, unit_count
FROM $latest_calls
LEFT JOIN addresses USING (eid)
LEFT JOIN $event_digests USING (eid)
LEFT JOIN $arrived_units USING (eid, num_1, ag_id)

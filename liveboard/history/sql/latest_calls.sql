SELECT
    eid, num_1, ad_ts, ag_id, tycod, sub_tycod, udts, xdts, esz, open_and_curent, arrived_at,
    called_at, closed_at
FROM $call_rows
QUALIFY row_number() OVER (
    PARTITION BY eid, num_1, ad_ts
    ORDER BY
        updated_at DESC, arrived_at DESC, ag_id DESC, tycod DESC, sub_tycod DESC,
        udts DESC, xdts DESC, esz DESC, open_and_curent DESC
) = 1

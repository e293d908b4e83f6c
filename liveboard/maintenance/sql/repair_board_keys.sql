SELECT *, count(*) OVER (PARTITION BY eid, num_1, ad_ts) - 1 AS rows_dropped
FROM $board_rows
WHERE eid IS NOT NULL AND num_1 IS NOT NULL AND ad_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY eid, num_1, ad_ts
    ORDER BY
        udts DESC, ag_id DESC, tycod DESC, sub_tycod DESC, xdts DESC, estnum DESC, edirpre DESC,
        efeanme DESC, efeatyp DESC, xstreet1 DESC, xstreet2 DESC, esz DESC, comments DESC, unit_count DESC
) = 1

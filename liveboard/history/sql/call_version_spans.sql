SELECT
    eid, num_1, ad_ts, row_number() OVER in_order AS version_no, ag_id, tycod, sub_tycod, esz, xdts,
    updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to
FROM (
    SELECT DISTINCT eid, num_1, ad_ts, updated_at, ag_id, tycod, sub_tycod, esz, xdts
    FROM $call_rows
    WHERE updated_at IS NOT NULL
)
WINDOW in_order AS (
    PARTITION BY eid, num_1, ad_ts
    ORDER BY
        updated_at, xdts NULLS FIRST, ag_id NULLS FIRST, tycod NULLS FIRST,
        sub_tycod NULLS FIRST, esz NULLS FIRST
)

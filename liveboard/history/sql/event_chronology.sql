WITH entries AS (
    SELECT eid, coalesce(written_at, arrived_at) AS happened_at, 'comment' AS kind, lin_grp, lin_ord,
        comm AS detail
    FROM $allowed_lines
    UNION
    SELECT eid, coalesce(updated_at, arrived_at), 'call', NULL, NULL,
        nullif(concat_ws(' ', num_1, ag_id, tycod, sub_tycod, xdts), '')
    FROM $agency_rows
    UNION
    SELECT eid, arrived_at, 'address', NULL, NULL,
        nullif(concat_ws(' ', estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2), '')
    FROM $location_rows
    UNION
    SELECT eid, coalesce(status_at, arrived_at), 'unit', NULL, NULL,
        nullif(concat_ws(' ', num_1, ag_id, unid, unit_status), '')
    FROM $unit_rows
)
SELECT
    eid,
    row_number() OVER (PARTITION BY eid ORDER BY happened_at, kind, lin_grp, lin_ord, detail) AS entry_no,
    * EXCLUDE (eid)
FROM entries
WHERE eid IS NOT NULL

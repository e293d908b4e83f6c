-- Comment lines, with empty text as null and their time as a timestamp.
SELECT
    eid, nullif(cdts, '') AS cdts, lin_grp, lin_ord, comm_key, nullif(comm, '') AS comm, arrived_at,
    CASE WHEN regexp_matches(cdts, '^[0-9]{14}') AND cdts >= '0001'
         THEN try_strptime(left(cdts, 14), '%Y%m%d%H%M%S') END AS written_at
FROM comment_lines

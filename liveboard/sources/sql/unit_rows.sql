-- Status changes, with empty text as null and their time as a timestamp.
SELECT
    eid,
    nullif(num_1, '') AS num_1,
    nullif(ag_id, '') AS ag_id,
    nullif(unid, '') AS unid,
    nullif(unit_status, '') AS unit_status,
    arrived_at,
    CASE WHEN regexp_matches(cdts, '^[0-9]{14}') AND cdts >= '0001'
         THEN try_strptime(left(cdts, 14), '%Y%m%d%H%M%S') END AS status_at
FROM unit_history

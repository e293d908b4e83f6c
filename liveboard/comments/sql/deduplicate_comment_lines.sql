SELECT
    eid, cdts, lin_grp, lin_ord, comm_key, comm,
    min(arrived_at) AS first_arrived_at, count(*) AS copies
FROM $line_rows
GROUP BY ALL

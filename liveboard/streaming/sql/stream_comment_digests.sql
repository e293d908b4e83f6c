WITH calls AS (
    SELECT DISTINCT eid, num_1, ad_ts, called_at FROM $call_rows
    WHERE arrived_at BETWEEN called_at - INTERVAL 2 HOUR AND called_at + INTERVAL 8 MINUTE
)
SELECT
    eid, num_1, ad_ts,
    left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments,
    count(*) AS line_count
FROM calls JOIN $allowed_lines USING (eid)
WHERE arrived_at BETWEEN called_at - INTERVAL 2 HOUR AND called_at + INTERVAL 8 MINUTE
GROUP BY ALL

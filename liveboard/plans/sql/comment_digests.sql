SELECT
    eid, num_1, ad_ts,
    left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments
FROM $agency_rows JOIN $allowed_lines USING (eid)
WHERE open_and_curent = 'T' AND ad_ts > '20240101115200'
GROUP BY ALL

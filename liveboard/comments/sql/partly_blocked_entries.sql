SELECT
    eid, cdts, lin_grp,
    count(*) FILTER (blocked) AS blocked_lines,
    count(*) FILTER (NOT blocked) AS allowed_lines,
    string_agg(comm, ' ' ORDER BY lin_ord, comm) FILTER (NOT blocked) AS allowed_text
FROM $judged_lines
WHERE eid IS NOT NULL AND cdts IS NOT NULL AND lin_grp IS NOT NULL
GROUP BY eid, cdts, lin_grp
HAVING blocked_lines > 0 AND allowed_lines > 0

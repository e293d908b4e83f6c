SELECT
    eid, row_number() OVER so_far AS line_no, cdts, comm,
    (sum(length(comm) + 1) OVER so_far - length(comm))::BIGINT AS start_at
FROM $allowed_lines
WHERE eid IS NOT NULL
WINDOW so_far AS (PARTITION BY eid ORDER BY cdts, lin_grp, lin_ord, comm ROWS UNBOUNDED PRECEDING)

SELECT eid, left(cdts, 14) AS written_ts, comm, length(comm) > 4000 AS overflows FROM comment_lines

SELECT
    eid,
    left(string_agg(comm, ' ' ORDER BY line_no), 4000) AS comments,
    count(*) AS line_count,
    length(string_agg(comm, ' ')) AS full_length,
    count(*) FILTER (start_at + length(comm) - 1 > 4000) AS lines_cut
FROM $ordered_comment_lines
GROUP BY eid

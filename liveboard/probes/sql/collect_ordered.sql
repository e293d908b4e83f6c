SELECT eid, (line_no - 1) // 1000 + 1 AS chunk_no, ((line_no - 1) % 1000)::INTEGER AS position, comm
FROM $ordered_comment_lines

SELECT * FROM comment_lines WHERE comm_key = 0 OR comm_key IS NULL

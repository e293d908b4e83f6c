SELECT * EXCLUDE (comments, unit_count) FROM board

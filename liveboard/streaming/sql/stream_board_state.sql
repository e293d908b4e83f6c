SELECT * EXCLUDE (as_of) FROM $feed_boards WHERE as_of = TIMESTAMP '2024-01-01 14:30:00'

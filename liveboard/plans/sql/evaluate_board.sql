WITH boards AS (SELECT TIMESTAMP '2024-01-01 12:00:00' AS as_of, * FROM $board_rows)
SELECT * EXCLUDE (called_at) FROM $evaluated_boards

SELECT * FROM $board_rows

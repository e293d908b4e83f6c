SELECT * FROM $board_rows WHERE xdts IS NULL

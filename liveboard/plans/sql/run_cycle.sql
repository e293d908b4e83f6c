SELECT * FROM $refresh_board

SELECT * FROM $board_rows WHERE ad_ts IS NULL OR left(ad_ts, 14) >= '20240101100000'

SELECT * EXCLUDE (old) FROM $merged_rows
WHERE xdts IS NULL AND (ad_ts IS NULL OR left(ad_ts, 14) >= '20240101100000')

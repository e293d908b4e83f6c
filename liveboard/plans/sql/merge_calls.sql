SELECT * EXCLUDE (old) FROM $upserted_rows

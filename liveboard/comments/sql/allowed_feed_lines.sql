SELECT * FROM $feed_rows
WHERE kind = 'comment' AND comm_key = 0 AND comm IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM $deny_rules WHERE regexp_matches(comm, pattern))

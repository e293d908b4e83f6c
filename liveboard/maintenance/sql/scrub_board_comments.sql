SELECT shown.* REPLACE (
    CASE WHEN EXISTS (FROM $deny_rules WHERE regexp_matches(shown.comments, pattern))
           OR (shown.comments IS NOT NULL AND eid IN (SELECT eid FROM $judged_lines WHERE blocked))
         THEN fresh.comments ELSE shown.comments END AS comments
)
FROM $board_rows AS shown LEFT JOIN $event_digests AS fresh USING (eid)

SELECT *, comm IN (SELECT comm FROM $rule_matches) AS blocked
FROM $line_rows
WHERE comm_key = 0 AND comm IS NOT NULL

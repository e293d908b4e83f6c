-- The deny patterns. DuckDB's \s lacks the vertical tab, so the POSIX class stands in for it.
SELECT rule_id, replace(pattern, '\s', '[[:space:]]') AS pattern
FROM (VALUES
    ('R1', '^[A-Z,/]{3,}(\s[A-Z]{2,})?(\s[A-Z]{2,})?:'),
    ('R2', '[A-Z,^0-9]{3,}/'),
    ('R3', 'END OF (K)?DOR RESPONSE'),
    ('R4', '-{3,}'),
    ('R5', '10-[0-9]{2}'),
    ('R6', 'LICENSE:'),
    ('R7', '\*{3,}'),
    ('R8', 'Field Event')
) AS rules(rule_id, pattern)

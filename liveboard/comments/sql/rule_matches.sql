-- Each different text of the history with each deny rule that occurs in it.
SELECT comm, rule_id
FROM (SELECT DISTINCT comm FROM comment_lines) JOIN $deny_rules ON regexp_matches(comm, pattern)

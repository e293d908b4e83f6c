WITH matches AS (SELECT *, count(*) OVER (PARTITION BY comm) AS rules FROM $rule_matches),
hits AS (SELECT * FROM comment_lines JOIN matches USING (comm) WHERE comm_key = 0)
SELECT
    rule_id,
    count(comm) AS lines_matched,
    count(comm) FILTER (rules = 1) AS lines_only,
    count(DISTINCT eid) AS events_matched
FROM $deny_rules LEFT JOIN hits USING (rule_id)
GROUP BY rule_id

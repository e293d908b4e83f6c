WITH compared AS (
    SELECT
        *,
        comm IN (SELECT comm FROM $rule_matches WHERE rule_id NOT IN ('R2', 'R6'))
            OR regexp_matches(comm, '[A-Z]{3,}/|[Ll][Ii][Cc][Ee][Nn][Ss][Ee]:') AS would_be_blocked
    FROM $judged_lines
    WHERE eid IS NOT NULL
)
SELECT
    eid,
    count(*) FILTER (blocked AND NOT would_be_blocked) AS lines_released,
    count(*) FILTER (would_be_blocked AND NOT blocked) AS lines_withheld,
    left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm) FILTER (NOT blocked), 4000)
    IS DISTINCT FROM
    left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm) FILTER (NOT would_be_blocked), 4000)
    AS digest_changes
FROM compared
GROUP BY eid
HAVING lines_released + lines_withheld > 0

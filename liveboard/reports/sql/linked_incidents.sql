WITH RECURSIVE timed AS (
    SELECT eid, min(called_at) AS began
    FROM $agency_rows
    WHERE eid IS NOT NULL AND called_at IS NOT NULL
    GROUP BY eid
),
places AS (SELECT * FROM timed JOIN $comparable_addresses USING (eid)),
links AS (
    SELECT DISTINCT a.eid AS one, b.eid AS other
    FROM places AS a JOIN places AS b USING (efeanme)
    WHERE abs(date_diff('second', a.began, b.began)) <= 480
        AND (
            a.estnum = b.estnum
            OR (a.xstreet1 = b.xstreet1 AND a.xstreet2 = b.xstreet2)
            OR (a.xstreet1 = b.xstreet2 AND a.xstreet2 = b.xstreet1)
        )
),
reachable(eid, reached) AS (
    SELECT eid, eid FROM timed
    UNION
    SELECT eid, other FROM reachable JOIN links ON one = reached
)
SELECT eid, min(reached) AS incident_id, count(*) AS incident_size FROM reachable GROUP BY eid

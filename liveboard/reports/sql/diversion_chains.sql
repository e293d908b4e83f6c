WITH RECURSIVE steps AS (
    SELECT DISTINCT ag_id, unid, status_at, eid, unit_status, min(status_at) OVER (PARTITION BY eid) AS began
    FROM $timed_statuses
    WHERE eid IS NOT NULL
),
pulls AS (
    SELECT eid, status_at, lag(eid) OVER in_order AS parent_eid
    FROM steps
    WINDOW in_order AS (PARTITION BY ag_id, unid ORDER BY status_at, eid, unit_status)
    QUALIFY unit_status = 'DP'
        AND lag(unit_status) OVER in_order <> 'AV'
        AND lag(began) OVER in_order < began
),
parents AS (SELECT eid, first(parent_eid ORDER BY status_at, parent_eid) AS parent_eid FROM pulls GROUP BY eid),
chains(eid, parent_eid, root_eid, depth) AS (
    SELECT DISTINCT eid, NULL::BIGINT, eid, 0 FROM steps ANTI JOIN parents USING (eid)
    UNION ALL
    SELECT parents.eid, parents.parent_eid, root_eid, depth + 1
    FROM parents JOIN chains ON chains.eid = parents.parent_eid
)
SELECT * FROM chains

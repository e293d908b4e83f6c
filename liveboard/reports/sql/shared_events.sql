WITH works AS (
    SELECT *, count(*) OVER (PARTITION BY ag_id) AS worked
    FROM (SELECT DISTINCT eid, ag_id FROM $latest_calls)
)
SELECT
    a.ag_id AS agency_a, b.ag_id AS agency_b,
    count(*) AS events_shared,
    count(*) / (a.worked + b.worked - count(*)) AS overlap
FROM works AS a JOIN works AS b ON a.eid = b.eid AND a.ag_id < b.ag_id
GROUP BY a.ag_id, b.ag_id, a.worked, b.worked

SELECT eid, num_1, ag_id, count(*) FILTER (age = 1) AS on_scene, count(DISTINCT unid) AS ever_arrived
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY ag_id, unid
            ORDER BY status_at DESC, arrived_at DESC, eid DESC, num_1 DESC, unit_status DESC
        ) AS age
    FROM $timed_statuses
    WHERE eid IS NOT NULL AND num_1 IS NOT NULL
)
WHERE unit_status = 'AR'
GROUP BY eid, num_1, ag_id
HAVING on_scene > 0

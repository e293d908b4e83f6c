SELECT
    eid, num_1, ag_id, unid,
    min(status_at) FILTER (unit_status = 'DP') AS dispatched_at,
    min(status_at) FILTER (unit_status = 'ER') AS en_route_at,
    min(status_at) FILTER (unit_status = 'AR') AS on_scene_at,
    max(status_at) FILTER (unit_status = 'AV') AS cleared_at,
    CASE WHEN on_scene_at >= dispatched_at
         THEN date_diff('second', dispatched_at, on_scene_at) END AS travel_seconds
FROM $unit_rows
WHERE eid IS NOT NULL AND num_1 IS NOT NULL AND ag_id IS NOT NULL AND unid IS NOT NULL
GROUP BY eid, num_1, ag_id, unid

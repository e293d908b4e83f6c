SELECT
    eid, num_1, ag_id,
    count(unid) AS unit_count,
    string_agg(unid, ',' ORDER BY first_at, unid) AS units,
    min(first_at) AS first_on_scene_at
FROM (SELECT eid, num_1, ag_id, unid, min(status_at) AS first_at FROM $arrival_rows GROUP BY ALL)
GROUP BY ALL

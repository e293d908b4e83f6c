SELECT eid, num_1, ag_id, unit_status, count(DISTINCT unid) AS units FROM $unit_rows GROUP BY ALL

SELECT eid, num_1, ag_id, count(DISTINCT unid) AS unit_count FROM $arrival_rows GROUP BY ALL

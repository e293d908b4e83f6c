SELECT * FROM $unit_rows
WHERE unit_status = 'AR' AND eid IS NOT NULL AND num_1 IS NOT NULL AND ag_id IS NOT NULL

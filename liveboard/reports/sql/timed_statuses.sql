SELECT * FROM $unit_rows
WHERE ag_id IS NOT NULL AND unid IS NOT NULL AND unit_status IS NOT NULL AND status_at IS NOT NULL

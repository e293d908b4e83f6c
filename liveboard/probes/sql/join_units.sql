SELECT * EXCLUDE (arrived_at) FROM $open_call_keys JOIN unit_history USING (eid, num_1, ag_id)

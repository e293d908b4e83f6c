SELECT eid, num_1, ag_id, ad_ts, comments FROM $open_call_keys JOIN $event_digests USING (eid)

-- The versions that have a whole key.
SELECT * FROM $agency_rows WHERE eid IS NOT NULL AND num_1 IS NOT NULL AND ad_ts IS NOT NULL

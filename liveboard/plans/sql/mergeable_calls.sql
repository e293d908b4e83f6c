SELECT * FROM $recent_calls
WHERE num_1 IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY eid, num_1, ad_ts) = 1

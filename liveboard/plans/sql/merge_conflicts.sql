SELECT
    *,
    CASE WHEN eid IS NULL OR num_1 IS NULL OR ad_ts IS NULL THEN 'null_key'
         WHEN count(*) OVER (PARTITION BY eid, num_1, ad_ts) > 1 THEN 'duplicate_key' END AS reason
FROM $recent_calls
QUALIFY reason IS NOT NULL

SELECT
    window_start, window_start + INTERVAL 8 MINUTE AS window_end, ag_id,
    count(DISTINCT (eid, num_1, ad_ts)) AS calls
FROM (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, called_at) - to_minutes(unnest([0, 2, 4, 6])) AS window_start
    FROM $call_rows
)
WHERE ag_id IS NOT NULL AND arrived_at < window_end
GROUP BY ALL

WITH nearby AS (
    SELECT
        called_at,
        time_bucket(INTERVAL 2 MINUTE, called_at) + to_minutes(unnest(range(0, 124, 2))) AS as_of
    FROM $latest_calls
)
SELECT
    as_of,
    count(*) FILTER (called_at > as_of - INTERVAL 8 MINUTE) AS calls_8_min,
    count(*) FILTER (called_at > as_of - INTERVAL 20 MINUTE) AS calls_20_min,
    count(*) AS calls_2_hours
FROM nearby
WHERE called_at <= as_of AND called_at > as_of - INTERVAL 2 HOUR
GROUP BY as_of

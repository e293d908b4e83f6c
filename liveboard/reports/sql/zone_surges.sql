WITH hourly AS (
    SELECT esz, date_trunc('hour', called_at) AS hour_start, count(DISTINCT eid) AS events
    FROM $latest_calls
    WHERE esz IS NOT NULL AND called_at IS NOT NULL
    GROUP BY ALL
)
SELECT hourly.*, coalesce(sum(earlier.events), 0) / 24 AS baseline
FROM hourly
LEFT JOIN hourly AS earlier
    ON earlier.esz = hourly.esz
    AND date_diff('hour', earlier.hour_start, hourly.hour_start) BETWEEN 1 AND 24
GROUP BY hourly.esz, hourly.hour_start, hourly.events
HAVING hourly.events >= 5 AND hourly.events > 3 * baseline

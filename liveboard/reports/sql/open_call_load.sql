SELECT ag_id, as_of, count(*) AS open_calls
FROM $latest_calls
JOIN generate_series(
    TIMESTAMP '2023-12-25 12:00:00', TIMESTAMP '2024-01-01 12:00:00', INTERVAL 2 MINUTE
) AS ticks(as_of) ON called_at <= as_of AND as_of < coalesce(closed_at, TIMESTAMP 'infinity')
WHERE ag_id IS NOT NULL AND (xdts IS NULL OR closed_at IS NOT NULL)
GROUP BY ALL

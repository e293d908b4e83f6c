WITH calls AS (
    SELECT eid, num_1, ad_ts, called_at, min(arrived_at) AS first_seen_at FROM $call_rows
    WHERE arrived_at BETWEEN called_at - INTERVAL 2 HOUR AND called_at + INTERVAL 20 MINUTE
    GROUP BY ALL
    HAVING count(xdts) = 0
)
SELECT eid, num_1, ad_ts, first_seen_at, called_at + INTERVAL 20 MINUTE AS deadline
FROM calls
WHERE deadline <= TIMESTAMP '2024-01-01 12:00:00'
    AND NOT EXISTS (
        SELECT 1 FROM unit_history AS units
        WHERE unit_status = 'AR' AND units.eid = calls.eid AND units.num_1 = calls.num_1
            AND arrived_at BETWEEN called_at - INTERVAL 2 HOUR AND called_at + INTERVAL 20 MINUTE
    )

WITH calls AS (
    SELECT DISTINCT eid, num_1, ag_id, ad_ts, called_at FROM $call_rows
    WHERE arrived_at BETWEEN called_at - INTERVAL 2 HOUR AND called_at + INTERVAL 20 MINUTE
)
SELECT eid, num_1, ag_id, ad_ts, count(DISTINCT unid) AS unit_count
FROM calls JOIN $arrival_rows USING (eid, num_1, ag_id)
WHERE arrived_at BETWEEN called_at - INTERVAL 2 HOUR AND called_at + INTERVAL 20 MINUTE
GROUP BY ALL

SELECT
    (3 - grouping(call_date) - grouping(ag_id) - grouping(tycod))::INTEGER AS detail_level,
    call_date, ag_id, tycod,
    count(*) AS calls, count(xdts) AS closed_calls, count(DISTINCT eid) AS events
FROM (SELECT *, called_at::DATE AS call_date FROM $latest_calls WHERE called_at IS NOT NULL)
GROUP BY ROLLUP (call_date, ag_id, tycod)
HAVING count(*) > 0

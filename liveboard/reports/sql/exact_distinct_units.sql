-- The exact counts, against which the estimated ones are checked.
SELECT
    ag_id, status_at::DATE AS status_date,
    count(*) AS arrivals, count(DISTINCT unid) AS units, count(DISTINCT eid) AS events
FROM $timed_statuses
WHERE unit_status = 'AR' AND eid IS NOT NULL
GROUP BY ag_id, ROLLUP (status_date)

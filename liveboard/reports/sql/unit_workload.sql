WITH timed AS (
    SELECT
        *,
        date_diff('second', status_at, lead(status_at, 1, status_at) OVER (
            PARTITION BY ag_id, unid ORDER BY status_at, unit_status
        )) AS lasted
    FROM (SELECT DISTINCT ag_id, unid, status_at, unit_status FROM $timed_statuses)
)
SELECT
    ag_id, unid, unit_status,
    count(*) AS spells, sum(lasted)::BIGINT AS total_seconds, max(lasted) AS longest_seconds
FROM timed
GROUP BY ALL

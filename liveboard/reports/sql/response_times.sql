WITH responses AS (
    SELECT
        ag_id, tycod,
        min(date_diff('second', called_at, status_at)) FILTER (status_at >= called_at) AS response
    FROM $latest_calls LEFT JOIN $arrival_rows USING (eid, num_1, ag_id)
    WHERE called_at IS NOT NULL AND ag_id IS NOT NULL
    GROUP BY eid, num_1, ad_ts, ag_id, tycod
)
SELECT
    ag_id, tycod, count(*) AS calls, count(response) AS answered,
    sum(response) / count(response) AS mean_seconds,
    list(response ORDER BY response)[(answered + 1) // 2] AS p50_seconds,
    list(response ORDER BY response)[(9 * answered + 9) // 10] AS p90_seconds
FROM responses
GROUP BY ag_id, tycod

WITH steps AS (
    SELECT *, lag(tycod) OVER (PARTITION BY eid, num_1, ad_ts ORDER BY version_no) AS from_type
    FROM $call_version_spans
    WHERE tycod IS NOT NULL
)
SELECT
    from_type, steps.tycod AS to_type,
    count(*) AS changes,
    count(DISTINCT (eid, num_1, ad_ts)) AS calls,
    count(*) FILTER (valid_from > called_at + INTERVAL 8 MINUTE) AS after_freeze
FROM steps JOIN $latest_calls USING (eid, num_1, ad_ts)
WHERE from_type <> steps.tycod
GROUP BY ALL

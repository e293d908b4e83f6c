WITH calls AS (SELECT * EXCLUDE (arrived_at) FROM $latest_calls WHERE called_at IS NOT NULL),
paired AS (
    SELECT 'comment' AS row_kind, called_at, arrived_at FROM calls JOIN $allowed_lines USING (eid)
    UNION ALL
    SELECT 'arrival', called_at, arrived_at FROM calls JOIN $arrival_rows USING (eid, num_1, ag_id)
),
cases AS (
    SELECT row_kind, unnest([2, 4, 8, 20, 60, 120]) AS lookback_minutes
    FROM (VALUES ('comment'), ('arrival')) AS kinds(row_kind)
)
SELECT
    row_kind, lookback_minutes,
    count(arrived_at) AS pairs,
    count(*) FILTER (arrived_at <= called_at + to_minutes(lookback_minutes)) AS pairs_caught,
    pairs_caught / nullif(pairs, 0) AS caught_share
FROM cases LEFT JOIN paired USING (row_kind)
GROUP BY row_kind, lookback_minutes

SELECT
    as_of,
    count(eid) AS board_rows,
    count(comments) AS commented_rows,
    coalesce(sum(unit_count), 0)::BIGINT AS unit_total
FROM (SELECT DISTINCT as_of FROM refresh_ticks) LEFT JOIN $replay_cycles USING (as_of)
GROUP BY as_of

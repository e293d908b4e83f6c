WITH open_rows AS (
    SELECT * FROM $board_rows
    WHERE xdts IS NULL AND eid IS NOT NULL AND num_1 IS NOT NULL AND ad_ts IS NOT NULL
),
calls AS (SELECT eid, coalesce(max(unit_count), 0) AS units FROM open_rows GROUP BY eid, num_1, ad_ts)
SELECT
    eid,
    (row_number() OVER (ORDER BY sum(units) DESC, eid))::INTEGER AS rank_no,
    count(*) AS calls,
    (SELECT count(DISTINCT ag_id) FROM open_rows WHERE open_rows.eid = calls.eid) AS agencies,
    sum(units)::BIGINT AS total_units
FROM calls
GROUP BY eid
QUALIFY rank_no <= 20

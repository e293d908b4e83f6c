-- The board after every tick, from an empty one. The including statement defines "ticks",
-- "open_rows" and "addresses" (each row with every as_of that sees it), "lines" and "arrivals".
WITH collected AS (
    SELECT * FROM open_rows WHERE ad_ts > strftime(as_of - INTERVAL 8 MINUTE, '%Y%m%d%H%M%S')
),
upserts AS (
    SELECT *
    FROM (
        SELECT DISTINCT
            as_of, eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1,
            estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz
        FROM collected JOIN addresses USING (as_of, eid)
        WHERE num_1 IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY as_of, eid, num_1, ad_ts) = 1
),
digests AS (
    SELECT
        as_of, eid, num_1, ad_ts,
        left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments
    FROM collected JOIN lines USING (eid)
    WHERE lines.arrived_at <= as_of
    GROUP BY ALL
),
counts AS (
    SELECT as_of, eid, num_1, ad_ts, ag_id, count(DISTINCT unid) AS unit_count
    FROM open_rows JOIN arrivals USING (eid, num_1, ag_id)
    WHERE arrivals.arrived_at <= as_of
        AND ad_ts > strftime(as_of - INTERVAL 20 MINUTE, '%Y%m%d%H%M%S')
    GROUP BY ALL
),
shown AS (
    -- A row shows its last upsert. Each closure ends one stay on the board.
    SELECT
        ticks.as_of, upserts.* EXCLUDE (as_of),
        count(xdts) OVER (PARTITION BY ticks.as_of, eid, num_1, ad_ts) AS stay
    FROM ticks JOIN upserts ON upserts.as_of <= ticks.as_of
    QUALIFY upserts.as_of = max(upserts.as_of) OVER (PARTITION BY ticks.as_of, eid, num_1, ad_ts)
)
SELECT
    shown.* EXCLUDE (stay),
    last_value(comments IGNORE NULLS) OVER this_stay AS comments,
    last_value(unit_count IGNORE NULLS) OVER this_stay AS unit_count
FROM shown
LEFT JOIN digests USING (as_of, eid, num_1, ad_ts)
LEFT JOIN counts USING (as_of, eid, num_1, ad_ts, ag_id)
WHERE xdts IS NULL AND left(ad_ts, 14) >= strftime(as_of - INTERVAL 2 HOUR, '%Y%m%d%H%M%S')
WINDOW this_stay AS (PARTITION BY eid, num_1, ad_ts, stay ORDER BY as_of)

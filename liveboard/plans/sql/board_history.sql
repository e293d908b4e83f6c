WITH runs AS (
    -- Equal rows at consecutive ticks keep the same distance between their tick and their number.
    SELECT
        *,
        as_of - INTERVAL 2 MINUTE * row_number() OVER (
            PARTITION BY
                eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1,
                estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz, comments, unit_count
            ORDER BY as_of
        ) AS run
    FROM $feed_boards
)
SELECT * EXCLUDE (run)
FROM (
    SELECT
        * EXCLUDE (as_of),
        min(as_of) AS valid_from,
        nullif(max(as_of), TIMESTAMP '2024-01-01 14:30:00') + INTERVAL 2 MINUTE AS valid_to
    FROM runs
    GROUP BY ALL
)

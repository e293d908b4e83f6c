-- The board after every tick of the change feed.
WITH ticks AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2024-01-01 12:02:00', TIMESTAMP '2024-01-01 14:30:00', INTERVAL 2 MINUTE
    )) AS as_of
),
feed AS $feed_rows,
open_rows AS (
    SELECT as_of, eid, num_1, ad_ts, ag_id, tycod, sub_tycod, udts, xdts, esz
    FROM ticks JOIN feed ON arrived_at <= as_of
    WHERE kind = 'agency'
    QUALIFY open_and_curent = 'T'
        AND row_number() OVER (PARTITION BY as_of, eid, num_1, ad_ts ORDER BY arrived_at DESC, seq DESC) = 1
),
addresses AS (
    SELECT as_of, eid, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2
    FROM ticks JOIN feed ON arrived_at <= as_of
    WHERE kind = 'location'
    QUALIFY curent = 'T'
        AND row_number() OVER (PARTITION BY as_of, eid ORDER BY arrived_at DESC, seq DESC) = 1
),
lines AS (SELECT eid, cdts, lin_grp, lin_ord, comm, arrived_at FROM $allowed_feed_lines),
arrivals AS (
    SELECT eid, num_1, ag_id, unid, arrived_at FROM feed WHERE kind = 'unit' AND unit_status = 'AR'
)
SELECT * FROM $boards_after_ticks

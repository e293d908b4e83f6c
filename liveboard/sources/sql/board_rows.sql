-- The inherited board, with empty text as null.
SELECT * REPLACE (
    nullif(ag_id, '') AS ag_id,
    nullif(tycod, '') AS tycod,
    nullif(sub_tycod, '') AS sub_tycod,
    nullif(ad_ts, '') AS ad_ts,
    nullif(udts, '') AS udts,
    nullif(xdts, '') AS xdts,
    nullif(num_1, '') AS num_1,
    nullif(estnum, '') AS estnum,
    nullif(edirpre, '') AS edirpre,
    nullif(efeanme, '') AS efeanme,
    nullif(efeatyp, '') AS efeatyp,
    nullif(xstreet1, '') AS xstreet1,
    nullif(xstreet2, '') AS xstreet2,
    nullif(comments, '') AS comments
)
FROM board

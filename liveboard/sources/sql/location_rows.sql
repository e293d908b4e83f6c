-- Versions of addresses, with empty text as null.
SELECT
    eid,
    nullif(estnum, '') AS estnum,
    nullif(edirpre, '') AS edirpre,
    nullif(efeanme, '') AS efeanme,
    nullif(efeatyp, '') AS efeatyp,
    nullif(xstreet1, '') AS xstreet1,
    nullif(xstreet2, '') AS xstreet2,
    nullif(curent, '') AS curent,
    arrived_at
FROM locations

-- Versions of calls, with empty text as null and their times as timestamps.
SELECT
    eid,
    nullif(num_1, '') AS num_1,
    nullif(ag_id, '') AS ag_id,
    nullif(tycod, '') AS tycod,
    nullif(sub_tycod, '') AS sub_tycod,
    nullif(ad_ts, '') AS ad_ts,
    nullif(udts, '') AS udts,
    nullif(xdts, '') AS xdts,
    esz,
    nullif(open_and_curent, '') AS open_and_curent,
    arrived_at,
    CASE WHEN regexp_matches(ad_ts, '^[0-9]{14}') AND ad_ts >= '0001'
         THEN try_strptime(left(ad_ts, 14), '%Y%m%d%H%M%S') END AS called_at,
    CASE WHEN regexp_matches(udts, '^[0-9]{14}') AND udts >= '0001'
         THEN try_strptime(left(udts, 14), '%Y%m%d%H%M%S') END AS updated_at,
    CASE WHEN regexp_matches(xdts, '^[0-9]{14}') AND xdts >= '0001'
         THEN try_strptime(left(xdts, 14), '%Y%m%d%H%M%S') END AS closed_at
FROM agency_events

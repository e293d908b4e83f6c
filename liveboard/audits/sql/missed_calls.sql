WITH calls AS (
    SELECT eid, num_1, ad_ts, called_at, min(arrived_at) AS call_seen_at
    FROM $call_rows
    WHERE called_at BETWEEN (SELECT min(as_of) FROM refresh_ticks) AND (SELECT max(as_of) FROM refresh_ticks)
    GROUP BY ALL
),
addresses AS (SELECT eid, min(arrived_at) AS address_seen_at FROM locations GROUP BY eid)
SELECT
    eid, num_1, ad_ts, call_seen_at, address_seen_at,
    CASE WHEN count(as_of) = 0 THEN 'no_tick'
         WHEN bool_and(call_seen_at > as_of) THEN 'late_call'
         WHEN address_seen_at IS NULL THEN 'no_address'
         ELSE 'late_address' END AS reason
FROM calls
LEFT JOIN addresses USING (eid)
LEFT JOIN refresh_ticks
    ON as_of >= called_at AND strftime(as_of - INTERVAL 8 MINUTE, '%Y%m%d%H%M%S') < ad_ts
GROUP BY eid, num_1, ad_ts, call_seen_at, address_seen_at
HAVING count(*) FILTER (as_of >= call_seen_at AND as_of >= address_seen_at) = 0

WITH versions AS (
    SELECT eid, num_1, ad_ts, count(DISTINCT (ag_id, tycod, sub_tycod, udts, xdts, esz)) AS open_versions
    FROM $call_rows
    WHERE open_and_curent = 'T'
    GROUP BY ALL
),
addresses AS (SELECT DISTINCT * EXCLUDE (arrived_at) FROM $location_rows WHERE curent = 'T')
SELECT eid, num_1, ad_ts, open_versions, count(curent) AS current_addresses
FROM versions LEFT JOIN addresses USING (eid)
GROUP BY eid, num_1, ad_ts, open_versions
HAVING open_versions <> 1 OR current_addresses <> 1

WITH open_rows AS (
    SELECT * FROM $agency_rows WHERE open_and_curent = 'T' AND ad_ts > '20240101100000'
),
calls AS (
    SELECT DISTINCT
        eid, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1,
        estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2, esz
    FROM open_rows JOIN $location_rows USING (eid)
    WHERE curent = 'T' AND num_1 IS NOT NULL
),
digests AS (
    SELECT
        eid, num_1, ad_ts,
        left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments
    FROM open_rows JOIN $allowed_lines USING (eid)
    GROUP BY ALL
)
SELECT calls.*, comments, unit_count
FROM calls
LEFT JOIN digests USING (eid, num_1, ad_ts)
LEFT JOIN $arrived_units USING (eid, num_1, ag_id)
QUALIFY count(*) OVER (PARTITION BY eid, num_1, ad_ts) = 1 AND xdts IS NULL

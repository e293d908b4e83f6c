-- The calls worth a notification. Expects a table "boards": board rows, each with its as_of.
WITH calls AS (
    SELECT *, upper(trim(tycod, ' ')) IN (
        'BLDGFIRE', 'BREATHING', 'CHEST', 'GASLEAK', 'MISSING', 'RESCUE', 'ROBBERY', 'UNCONSCIOUS'
    ) AS urgent,
    CASE WHEN regexp_matches(ad_ts, '^[0-9]{14}')
         THEN try_strptime(left(ad_ts, 14), '%Y%m%d%H%M%S') END AS called_at
    FROM boards
    WHERE eid IS NOT NULL AND num_1 IS NOT NULL
      AND left(ad_ts, 14) >= strftime(as_of - INTERVAL 2 HOUR, '%Y%m%d%H%M%S')
    QUALIFY count(xdts) OVER (PARTITION BY as_of, eid, num_1, ad_ts) = 0 AND row_number() OVER (
        PARTITION BY as_of, eid, num_1, ad_ts
        ORDER BY
            udts DESC, ag_id DESC, tycod DESC, sub_tycod DESC, estnum DESC, edirpre DESC,
            efeanme DESC, efeatyp DESC, xstreet1 DESC, xstreet2 DESC, esz DESC, comments DESC,
            unit_count DESC
    ) = 1
),
events AS (
    SELECT as_of, eid, count(DISTINCT nullif(upper(trim(ag_id, ' ')), '')) AS agencies
    FROM calls
    GROUP BY as_of, eid
),
judged AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN urgent THEN 'urgent_type' END,
        CASE WHEN urgent AND called_at <= as_of - INTERVAL 8 MINUTE AND coalesce(unit_count, 0) = 0
             THEN 'no_unit_yet' END,
        CASE WHEN unit_count >= 3 THEN 'many_units' END,
        CASE WHEN agencies >= 3 THEN 'many_agencies' END,
        CASE WHEN regexp_matches(lower(comments), 'not breathing|turning blue|trapped|shots fired')
             THEN 'urgent_wording' END
    ) AS reasons
    FROM calls JOIN events USING (as_of, eid)
)
SELECT
    as_of, eid, num_1, ad_ts, ag_id, tycod,
    concat_ws(' ', estnum, edirpre, efeanme, efeatyp) AS address,
    unit_count,
    agencies,
    greatest(4 - len(string_split(reasons, ',')), 1)::INTEGER AS priority,
    reasons,
    called_at
FROM judged
WHERE reasons != ''

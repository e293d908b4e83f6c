WITH compared AS (
    SELECT
        *,
        concat_ws(',',
            CASE WHEN ag_id IS DISTINCT FROM old.ag_id THEN 'ag_id' END,
            CASE WHEN tycod IS DISTINCT FROM old.tycod THEN 'tycod' END,
            CASE WHEN sub_tycod IS DISTINCT FROM old.sub_tycod THEN 'sub_tycod' END,
            CASE WHEN udts IS DISTINCT FROM old.udts THEN 'udts' END,
            CASE WHEN xdts IS DISTINCT FROM old.xdts THEN 'xdts' END,
            CASE WHEN estnum IS DISTINCT FROM old.estnum THEN 'estnum' END,
            CASE WHEN edirpre IS DISTINCT FROM old.edirpre THEN 'edirpre' END,
            CASE WHEN efeanme IS DISTINCT FROM old.efeanme THEN 'efeanme' END,
            CASE WHEN efeatyp IS DISTINCT FROM old.efeatyp THEN 'efeatyp' END,
            CASE WHEN xstreet1 IS DISTINCT FROM old.xstreet1 THEN 'xstreet1' END,
            CASE WHEN xstreet2 IS DISTINCT FROM old.xstreet2 THEN 'xstreet2' END,
            CASE WHEN esz IS DISTINCT FROM old.esz THEN 'esz' END,
            CASE WHEN comments IS DISTINCT FROM old.comments THEN 'comments' END,
            CASE WHEN unit_count IS DISTINCT FROM old.unit_count THEN 'unit_count' END
        ) AS changed,
        CASE WHEN xdts IS NOT NULL THEN 'closed'
             WHEN left(ad_ts, 14) < '20240101100000' THEN 'expired'
             WHEN old IS NULL THEN 'inserted'
             WHEN changed <> '' THEN 'updated' END AS change_type
    FROM $merged_rows
)
SELECT eid, num_1, ad_ts, change_type, CASE WHEN change_type = 'updated' THEN changed END AS changed_columns
FROM compared
WHERE change_type = 'inserted' OR (change_type IS NOT NULL AND old IS NOT NULL)

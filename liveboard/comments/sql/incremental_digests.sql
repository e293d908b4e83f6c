WITH together AS (
    SELECT
        eid,
        left(string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm), 4000) AS comments,
        count(*) AS line_count
    FROM (FROM $allowed_lines UNION ALL BY NAME FROM $allowed_feed_lines)
    WHERE eid IS NOT NULL
    GROUP BY eid
)
SELECT
    together.*,
    CASE WHEN stored.eid IS NULL THEN 'inserted'
         WHEN stored.comments <> together.comments THEN 'updated'
         ELSE 'kept' END AS change_type
FROM together LEFT JOIN $event_digests AS stored ON stored.eid = together.eid

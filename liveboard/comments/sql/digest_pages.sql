WITH narratives AS (
    SELECT eid, string_agg(comm, ' ' ORDER BY cdts, lin_grp, lin_ord, comm) AS narrative
    FROM $allowed_lines
    WHERE eid IS NOT NULL
    GROUP BY eid
),
paged AS (
    SELECT eid, [substr(narrative, first, 4000) FOR first IN range(1, length(narrative) + 1, 4000)] AS pages
    FROM narratives
)
SELECT eid, generate_subscripts(pages, 1) AS page_no, unnest(pages) AS page_text FROM paged

SELECT
    eid, num_1, ag_id,
    first_value(seen_at) OVER in_order AS first_seen_at, seen_at AS alerted_at, unid AS third_unit
FROM (
    SELECT eid, num_1, ag_id, unid, min(arrived_at) AS seen_at FROM $arrival_rows
    WHERE unid IS NOT NULL
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY eid, num_1, ag_id ORDER BY seen_at, unid)
QUALIFY row_number() OVER in_order = 3

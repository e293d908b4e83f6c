WITH upserted AS $upserted_rows,
digests AS $comment_digests,
counts AS $arrived_unit_counts,
sizes AS (
    SELECT
        (SELECT count(*) FROM $recent_calls) AS staged_calls,
        (SELECT count(*) FROM digests) AS staged_digests,
        (SELECT count(*) FROM counts) AS staged_counts,
        (SELECT count(*) FROM upserted WHERE old IS NULL) AS new_rows,
        (SELECT count(*) FROM $board_rows JOIN $mergeable_calls USING (eid, num_1, ad_ts)) AS known_rows,
        (SELECT count(*) FROM upserted JOIN digests USING (eid, num_1, ad_ts)) AS commented,
        (SELECT count(*) FROM upserted JOIN counts USING (eid, num_1, ad_ts, ag_id)) AS counted,
        (SELECT count(*) FROM upserted) AS all_rows,
        (SELECT count(*) FROM upserted WHERE xdts IS NULL) AS open_rows,
        (SELECT count(*) FROM $refresh_board) AS final_rows
)
SELECT steps.*
FROM sizes, (VALUES
    (1, 'collect_calls', staged_calls, 0, 0, staged_calls),
    (2, 'collect_comments', staged_digests, 0, 0, staged_digests),
    (3, 'collect_counts', staged_counts, 0, 0, staged_counts),
    (4, 'merge_calls', new_rows, known_rows, 0, all_rows),
    (5, 'merge_comments', 0, commented, 0, all_rows),
    (6, 'merge_counts', 0, counted, 0, all_rows),
    (7, 'purge_calls', 0, 0, staged_calls, 0),
    (8, 'purge_comments', 0, 0, staged_digests, 0),
    (9, 'purge_counts', 0, 0, staged_counts, 0),
    (10, 'evict_closed', 0, 0, all_rows - open_rows, open_rows),
    (11, 'evict_expired', 0, 0, open_rows - final_rows, final_rows)
) AS steps(step_no, step_name, rows_inserted, rows_updated, rows_deleted, rows_after)

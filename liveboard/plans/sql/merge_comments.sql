SELECT shown.* REPLACE (coalesce(fresh.comments, shown.comments) AS comments)
FROM $board_rows AS shown LEFT JOIN $comment_digests AS fresh USING (eid, num_1, ad_ts)

-- The board after all three merges, before anything is evicted.
SELECT shown.* REPLACE (
    coalesce(digests.comments, shown.comments) AS comments,
    coalesce(counts.unit_count, shown.unit_count) AS unit_count
)
FROM $upserted_rows AS shown
LEFT JOIN $comment_digests AS digests USING (eid, num_1, ad_ts)
LEFT JOIN $arrived_unit_counts AS counts USING (eid, num_1, ad_ts, ag_id)

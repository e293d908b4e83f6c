SELECT
    eid, num_1, ad_ts, rule_id,
    (length(regexp_replace(comments, pattern || '(?s:.*)', '')) + 1)::INTEGER AS match_start,
    regexp_extract(comments, pattern) AS matched_text
FROM $board_rows JOIN $deny_rules ON regexp_matches(comments, pattern)

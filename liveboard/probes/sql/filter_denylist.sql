SELECT * FROM comment_lines ANTI JOIN $rule_matches USING (comm) WHERE comm <> ''

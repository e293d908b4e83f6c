SELECT * FROM $judged_lines WHERE NOT blocked

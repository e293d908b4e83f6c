-- Current addresses in upper case without padding. DuckDB would keep a sharp s as one letter.
SELECT eid, nullif(upper(replace(trim(COLUMNS(* EXCLUDE (eid, curent, arrived_at)), ' '), 'ß', 'SS')), '')
FROM locations
WHERE curent = 'T'

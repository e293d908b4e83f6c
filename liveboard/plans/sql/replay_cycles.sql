WITH ticks AS (SELECT DISTINCT as_of FROM refresh_ticks),
open_rows AS (FROM ticks JOIN $agency_rows ON arrived_at <= as_of WHERE open_and_curent = 'T'),
addresses AS (FROM ticks JOIN $location_rows ON arrived_at <= as_of WHERE curent = 'T'),
lines AS $allowed_lines,
arrivals AS (FROM $unit_rows WHERE unit_status = 'AR')
SELECT * FROM $boards_after_ticks

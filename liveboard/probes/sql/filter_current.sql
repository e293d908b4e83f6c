SELECT * FROM agency_events WHERE open_and_curent = 'T'

SELECT * FROM unit_history WHERE unit_status = 'AR'

SELECT * EXCLUDE (as_of) FROM $replay_cycles WHERE as_of = (SELECT max(as_of) FROM refresh_ticks)

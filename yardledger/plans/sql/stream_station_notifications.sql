SELECT * EXCLUDE (logged_at, station) FROM station_outcomes

SELECT * FROM station_rows

SELECT event_id, payload FROM station_outcomes WHERE outcome = 'notify'

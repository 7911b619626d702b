SELECT reading_id, station, label, qty, active, longitude, ratio, born, seen, start_date FROM readings

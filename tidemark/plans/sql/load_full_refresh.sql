SELECT reading_id, station, label, qty, active, longitude, ratio, born, seen, start_date
FROM readings WHERE CAST(landed_at AS DATE) = (SELECT max(CAST(landed_at AS DATE)) FROM readings)

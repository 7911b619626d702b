SELECT reading_id, station, label, qty, active, longitude, ratio, born, seen, start_date,
       strftime(landed_at, '%Y') AS load_year, strftime(landed_at, '%m') AS load_month, strftime(landed_at, '%d') AS load_day
FROM readings

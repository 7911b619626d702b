SELECT reading_id, file_name, CAST(landed_at AS DATE) AS run_date,
       strftime(landed_at, '%Y') AS load_year, strftime(landed_at, '%m') AS load_month,
       strftime(landed_at, '%d') AS load_day
FROM readings

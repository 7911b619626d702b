SELECT id, name, age, address, flag,
       strftime(run_date, '%Y') AS load_year, strftime(run_date, '%m') AS load_month, strftime(run_date, '%d') AS load_day
FROM person_batch

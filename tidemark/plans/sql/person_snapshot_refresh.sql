SELECT id, name, age, address, flag FROM person_batch WHERE run_date = (SELECT max(run_date) FROM person_batch)

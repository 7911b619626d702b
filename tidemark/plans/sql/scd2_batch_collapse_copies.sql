WITH d AS (SELECT DISTINCT run_date, id, name, age, address, flag FROM person_batch WHERE id IS NOT NULL)
SELECT * FROM d WHERE (run_date, id) IN (SELECT (run_date, id) FROM d GROUP BY run_date, id HAVING count(*) = 1)

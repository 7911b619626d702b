WITH day AS (SELECT * FROM person_batch WHERE run_date = DATE '2024-03-01' AND id IS NOT NULL),
d AS (SELECT DISTINCT id, name, age, address, flag FROM day),
valid AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1))
SELECT id, name, age, address, DATE '2024-03-01' AS start_date__, DATE '9999-12-31' AS end_date__
FROM valid WHERE flag IS DISTINCT FROM 'd'

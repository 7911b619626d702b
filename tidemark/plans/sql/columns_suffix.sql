WITH day AS (SELECT * FROM person_batch WHERE run_date = DATE '2024-03-01' AND id IS NOT NULL),
d AS (SELECT DISTINCT id, name, age, address, flag FROM day),
valid AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
cur AS (SELECT * FROM person_history WHERE end_date__ = DATE '9999-12-31')
SELECT id AS id__, name AS name__, age AS age__, address AS address__, flag AS flag__ FROM valid

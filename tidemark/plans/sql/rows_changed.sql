WITH day AS (SELECT * FROM person_batch WHERE run_date = DATE '2024-03-01' AND id IS NOT NULL),
d AS (SELECT DISTINCT id, name, age, address, flag FROM day),
valid AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
cur AS (SELECT * FROM person_history WHERE end_date__ = DATE '9999-12-31')
SELECT c.*, v.id AS id__, v.name AS name__, v.age AS age__, v.address AS address__, v.flag AS flag__
FROM cur c JOIN valid v ON c.id = v.id
WHERE NOT (c.name IS NOT DISTINCT FROM v.name AND c.age IS NOT DISTINCT FROM v.age AND c.address IS NOT DISTINCT FROM v.address)

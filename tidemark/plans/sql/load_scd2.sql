WITH day AS (SELECT * FROM person_batch WHERE run_date = DATE '2024-03-01' AND id IS NOT NULL),
d AS (SELECT DISTINCT id, name, age, address, flag FROM day),
valid AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
cur AS (SELECT * FROM person_history WHERE end_date__ = DATE '9999-12-31')
SELECT * FROM person_history WHERE end_date__ <> DATE '9999-12-31'
UNION ALL
SELECT c.id, c.name, c.age, c.address, c.start_date__,
       CASE WHEN v.id IS NULL OR (v.flag IS DISTINCT FROM 'd' AND c.name IS NOT DISTINCT FROM v.name AND c.age IS NOT DISTINCT FROM v.age AND c.address IS NOT DISTINCT FROM v.address)
            THEN c.end_date__ ELSE DATE '2024-03-01' END AS end_date__
FROM cur c LEFT JOIN valid v ON c.id = v.id
UNION ALL
SELECT v.id, v.name, v.age, v.address, DATE '2024-03-01', DATE '9999-12-31'
FROM valid v
WHERE v.flag IS DISTINCT FROM 'd'
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = v.id AND c.name IS NOT DISTINCT FROM v.name AND c.age IS NOT DISTINCT FROM v.age AND c.address IS NOT DISTINCT FROM v.address)

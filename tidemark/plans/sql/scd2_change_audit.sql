WITH day AS (SELECT * FROM person_batch WHERE run_date = DATE '2024-03-01' AND id IS NOT NULL),
d AS (SELECT DISTINCT id, name, age, address, flag FROM day),
valid AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
cur AS (SELECT * FROM person_history WHERE end_date__ = DATE '9999-12-31'),
ids AS (SELECT DISTINCT id FROM cur WHERE id IS NOT NULL)
SELECT i.id,
       CASE WHEN v.id IS NULL THEN 'carried'
            WHEN v.flag IS NOT DISTINCT FROM 'd' THEN 'deleted'
            WHEN EXISTS (SELECT 1 FROM cur c WHERE c.id = v.id AND c.name IS NOT DISTINCT FROM v.name AND c.age IS NOT DISTINCT FROM v.age AND c.address IS NOT DISTINCT FROM v.address) THEN 'unchanged'
            ELSE 'changed' END AS change
FROM ids i LEFT JOIN valid v ON i.id = v.id
UNION ALL
SELECT v.id, CASE WHEN v.flag IS NOT DISTINCT FROM 'd' THEN 'ignored_delete' ELSE 'new' END
FROM valid v WHERE v.id NOT IN (SELECT id FROM ids)

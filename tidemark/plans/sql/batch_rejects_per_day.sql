SELECT run_date, reason, count(*) AS n FROM (
WITH d AS (SELECT DISTINCT run_date, id, name, age, address, flag FROM person_batch WHERE id IS NOT NULL),
bad AS (SELECT run_date, id FROM d GROUP BY run_date, id HAVING count(*) > 1)
SELECT file_name, line_no, run_date, id, name, age, address, flag, 'null_key' AS reason
FROM person_batch WHERE id IS NULL
UNION ALL
SELECT b.file_name, b.line_no, b.run_date, b.id, b.name, b.age, b.address, b.flag, 'conflicting_repeat'
FROM person_batch b JOIN bad USING (run_date, id)
) GROUP BY run_date, reason

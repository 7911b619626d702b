WITH a AS (
  SELECT DISTINCT id, name, age, address FROM person_history
  WHERE id IS NOT NULL AND start_date__ <= DATE '2023-06-30' AND DATE '2023-06-30' < end_date__
), b AS (
  SELECT DISTINCT id, name, age, address FROM person_history
  WHERE id IS NOT NULL AND start_date__ <= DATE '2023-12-31' AND DATE '2023-12-31' < end_date__
), moved AS (
  SELECT id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
  UNION
  SELECT id FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
)
SELECT m.id,
       CASE WHEN m.id NOT IN (SELECT id FROM a) THEN 'opened'
            WHEN m.id NOT IN (SELECT id FROM b) THEN 'closed'
            ELSE 'changed' END AS change
FROM moved m

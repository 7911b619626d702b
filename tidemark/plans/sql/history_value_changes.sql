WITH spans AS (SELECT * FROM person_history WHERE id IS NOT NULL AND end_date__ > start_date__),
pairs AS (
  SELECT o.id, n.start_date__ AS day, o.name AS n0, n.name AS n1, CAST(o.age AS VARCHAR) AS a0, CAST(n.age AS VARCHAR) AS a1,
         o.address AS d0, n.address AS d1
  FROM spans o JOIN spans n ON n.id = o.id AND n.start_date__ = o.end_date__
)
SELECT DISTINCT id, day, 'name' AS field, n0 AS old_value, n1 AS new_value FROM pairs WHERE n0 IS DISTINCT FROM n1
UNION ALL
SELECT DISTINCT id, day, 'age', a0, a1 FROM pairs WHERE a0 IS DISTINCT FROM a1
UNION ALL
SELECT DISTINCT id, day, 'address', d0, d1 FROM pairs WHERE d0 IS DISTINCT FROM d1

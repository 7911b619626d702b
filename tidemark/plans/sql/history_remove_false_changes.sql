WITH spans AS (SELECT DISTINCT * FROM person_history WHERE id IS NOT NULL AND end_date__ > start_date__),
marked AS (
  SELECT *, CASE WHEN start_date__ <= max(end_date__) OVER (PARTITION BY id, name, age, address
    ORDER BY start_date__, end_date__ ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh
  FROM spans
),
sets AS (SELECT *, sum(fresh) OVER (PARTITION BY id, name, age, address ORDER BY start_date__, end_date__ ROWS UNBOUNDED PRECEDING) AS part FROM marked)
SELECT id, name, age, address, min(start_date__) AS start_date__, max(end_date__) AS end_date__ FROM sets GROUP BY id, name, age, address, part
UNION ALL
SELECT id, name, age, address, start_date__, end_date__ FROM person_history WHERE id IS NULL OR end_date__ <= start_date__

WITH sound AS (SELECT DISTINCT * FROM person_history WHERE id IS NOT NULL AND end_date__ >= start_date__),
longest AS (
  SELECT *, row_number() OVER (PARTITION BY id, start_date__
    ORDER BY end_date__ DESC, name DESC NULLS LAST, age DESC NULLS LAST, address DESC NULLS LAST) AS nth
  FROM sound WHERE end_date__ > start_date__
)
SELECT id, name, age, address, start_date__,
       least(end_date__, lead(start_date__, 1, DATE '9999-12-31') OVER (PARTITION BY id ORDER BY start_date__)) AS end_date__
FROM longest WHERE nth = 1
UNION ALL
SELECT id, name, age, address, start_date__, end_date__ FROM sound WHERE end_date__ = start_date__

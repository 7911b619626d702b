WITH d AS (SELECT DISTINCT * FROM person_history WHERE id IS NOT NULL)
SELECT id, count(*) AS versions, min(start_date__) AS first_start,
       bool_or(end_date__ = DATE '9999-12-31') AS is_open
FROM d GROUP BY id

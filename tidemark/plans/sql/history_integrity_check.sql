WITH d AS (SELECT DISTINCT * FROM person_history WHERE id IS NOT NULL),
k AS (SELECT * FROM person_history WHERE id IS NOT NULL),
dn AS MATERIALIZED (SELECT row_number() OVER (ORDER BY id, name, age, address, start_date__, end_date__) AS rn, * FROM d)
SELECT NULL::BIGINT AS id, 'null_key' AS rule, count(*) AS n FROM person_history WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT id, 'duplicate_row', n FROM (
  SELECT k.id, count(*) - (SELECT count(*) FROM d WHERE d.id = k.id) AS n FROM k GROUP BY k.id) WHERE n > 0
UNION ALL
SELECT id, 'multiple_open', count(*) FROM d WHERE end_date__ = DATE '9999-12-31' GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT a.id, 'overlap', count(*) FROM dn a
  JOIN dn b
  ON a.id = b.id AND a.rn < b.rn
 AND a.start_date__ < a.end_date__ AND b.start_date__ < b.end_date__
 AND a.start_date__ < b.end_date__ AND b.start_date__ < a.end_date__
GROUP BY a.id
UNION ALL
SELECT id, 'inverted', count(*) FROM k WHERE end_date__ < start_date__ GROUP BY id

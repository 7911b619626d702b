WITH o AS (SELECT start_date__ AS day, count(*) AS n FROM person_history GROUP BY 1),
c AS (SELECT end_date__ AS day, count(*) AS n FROM person_history WHERE end_date__ <> DATE '9999-12-31' GROUP BY 1)
SELECT coalesce(o.day, c.day) AS day, coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed
FROM o FULL OUTER JOIN c ON o.day = c.day

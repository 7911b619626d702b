WITH s AS (
  SELECT DISTINCT id, start_date__, end_date__ FROM person_history
  WHERE id IS NOT NULL AND start_date__ < end_date__
), r AS (
  SELECT *, max(end_date__) OVER (PARTITION BY id ORDER BY start_date__, end_date__
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s
)
SELECT id, reach AS gap_start, start_date__ AS gap_end, CAST(date_diff('day', reach, start_date__) AS BIGINT) AS days
FROM r WHERE reach < start_date__

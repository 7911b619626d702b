WITH once AS (
  SELECT reading_id, station, label, qty, active, longitude, ratio, born, seen, start_date, min(landed_at) AS landed
  FROM readings GROUP BY ALL
)
SELECT CAST(seen AS DATE) AS day, station, count(*) AS readings, CAST(sum(qty) AS BIGINT) AS qty_sum,
       count(*) FILTER (WHERE CAST(landed AS DATE) > CAST(seen AS DATE)) AS late
FROM once GROUP BY ALL

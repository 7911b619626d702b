WITH content AS (
  SELECT file_name, list_sort(list(DISTINCT CAST({'a': reading_id, 'b': station, 'c': label, 'd': qty, 'e': active, 'f': longitude,
           'g': ratio, 'h': born, 'i': seen, 'j': start_date} AS VARCHAR))) AS body,
         min(landed_at) AS landed, count(*) AS row_count
  FROM readings GROUP BY file_name
),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY body ORDER BY landed, file_name) AS first_file_name FROM content
)
SELECT file_name, first_file_name, row_count FROM ranked WHERE file_name <> first_file_name

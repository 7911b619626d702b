SELECT CASE WHEN id IS NULL THEN '' WHEN id = '' OR regexp_matches(id, '[,"\n\r]') THEN '"' || replace(id, '"', '""') || '"' ELSE id END || ',' || CASE WHEN word IS NULL THEN '' WHEN word = '' OR regexp_matches(word, '[,"\n\r]') THEN '"' || replace(word, '"', '""') || '"' ELSE word END AS line FROM (SELECT DISTINCT id, word FROM word_list) ORDER BY id NULLS FIRST

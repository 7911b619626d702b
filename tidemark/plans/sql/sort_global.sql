SELECT id, word FROM word_list ORDER BY id NULLS FIRST

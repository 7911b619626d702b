SELECT DISTINCT id, word FROM word_list

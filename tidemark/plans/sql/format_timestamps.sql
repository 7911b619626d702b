SELECT reading_id, file_name, strftime(seen, '%Y-%m-%d %H:%M:%S.%f') AS seen_text FROM readings

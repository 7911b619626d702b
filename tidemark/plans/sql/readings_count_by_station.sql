SELECT station, count(label) AS count_label FROM readings GROUP BY station

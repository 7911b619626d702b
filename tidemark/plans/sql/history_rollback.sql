SELECT id, name, age, address, start_date__,
       CASE WHEN end_date__ > DATE '2023-06-30' THEN DATE '9999-12-31' ELSE end_date__ END AS end_date__
FROM person_history WHERE start_date__ <= DATE '2023-06-30'

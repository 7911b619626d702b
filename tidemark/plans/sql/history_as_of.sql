SELECT * FROM person_history WHERE start_date__ <= DATE '2023-06-30' AND DATE '2023-06-30' < end_date__

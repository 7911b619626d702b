SELECT * FROM person_history WHERE end_date__ = DATE '9999-12-31'

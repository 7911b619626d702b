SELECT * FROM person_history

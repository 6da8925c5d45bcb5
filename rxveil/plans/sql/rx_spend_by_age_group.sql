SELECT * FROM spend_by_age

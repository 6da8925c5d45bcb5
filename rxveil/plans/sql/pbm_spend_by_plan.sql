SELECT * FROM spend_by_plan

SELECT * FROM active_by_plan

SELECT * FROM spend_by_month

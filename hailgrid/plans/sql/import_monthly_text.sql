SELECT * FROM stored_months

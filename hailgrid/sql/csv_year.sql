-- The raw lines' trips of 2013 that have a month.
SELECT * FROM placed_csv_trips WHERE year = 2013 AND month IS NOT NULL

-- The history's trips of 2013 with both ends in the city.
SELECT * FROM placed_history WHERE year = 2013 AND in_city

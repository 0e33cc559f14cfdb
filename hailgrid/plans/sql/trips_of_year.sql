SELECT * FROM trips WHERE year(pickup_datetime) = 2013

SELECT * FROM trips WHERE hour(pickup_datetime) NOT BETWEEN 3 AND 19

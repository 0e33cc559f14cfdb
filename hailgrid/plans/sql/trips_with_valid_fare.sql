SELECT * FROM trips WHERE isfinite(fare_amount) AND fare_amount > 0 AND fare_amount <= 2000

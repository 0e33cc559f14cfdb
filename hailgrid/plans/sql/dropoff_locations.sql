SELECT trip_key, dropoff_location AS location
FROM placed_history
WHERE abs(dropoff_longitude) < 1e13 AND abs(dropoff_latitude) < 1e13

SELECT * FROM trips
WHERE pickup_longitude BETWEEN -75 AND -72 AND pickup_latitude BETWEEN 39 AND 42
  AND dropoff_longitude BETWEEN -75 AND -72 AND dropoff_latitude BETWEEN 39 AND 42

SELECT * FROM trips
WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
  AND dropoff_longitude <> 0 AND dropoff_latitude <> 0

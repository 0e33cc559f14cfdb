SELECT trip_key, 'PICKUP' AS endpoint, pickup_longitude AS longitude, pickup_latitude AS latitude
FROM trips
UNION ALL
SELECT trip_key, 'DROPOFF', dropoff_longitude, dropoff_latitude
FROM trips

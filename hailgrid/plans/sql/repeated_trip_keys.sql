SELECT trip_key,
       count(*) AS row_count,
       count(DISTINCT (fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
                       dropoff_longitude, dropoff_latitude, passenger_count)) AS version_count,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM trips
WHERE trip_key <> ''
GROUP BY trip_key
HAVING count(*) > 1

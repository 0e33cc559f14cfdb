SELECT route,
       count(*) AS trip_count,
       sum(fare_amount) AS total_fare,
       avg(fare_amount) AS mean_fare,
       min(fare_amount) AS min_fare,
       median(fare_amount) AS median_fare,
       max(fare_amount) AS max_fare
FROM placed_history
WHERE year = 2013 AND routed AND paid
GROUP BY route

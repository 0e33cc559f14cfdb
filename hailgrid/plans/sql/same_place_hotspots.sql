SELECT pickup_location AS location,
       count(*) AS pickup_count,
       count(*) FILTER (pickup_location = dropoff_location) AS same_place_count,
       count(*) FILTER (degrees[1:2] = degrees[3:4]) AS unmoved_count,
       same_place_count / pickup_count AS same_place_share,
       avg(fare_amount) FILTER (paid AND pickup_location = dropoff_location) AS mean_fare
FROM city_year
GROUP BY pickup_location
HAVING same_place_count > 0

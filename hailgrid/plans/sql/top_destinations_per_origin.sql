SELECT pickup_location,
       row_number() OVER (
           PARTITION BY pickup_location ORDER BY count(*) DESC, dropoff_location
       )::INTEGER AS rank,
       dropoff_location,
       count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_location) AS share
FROM city_year
GROUP BY pickup_location, dropoff_location
QUALIFY rank <= 5

SELECT least(pickup_location, dropoff_location) AS location_a,
       greatest(pickup_location, dropoff_location) AS location_b,
       count(*) FILTER (pickup_location < dropoff_location) AS a_to_b_count,
       count(*) FILTER (pickup_location > dropoff_location) AS b_to_a_count,
       (a_to_b_count - b_to_a_count) / count(*) AS imbalance
FROM city_year
WHERE pickup_location <> dropoff_location
GROUP BY location_a, location_b

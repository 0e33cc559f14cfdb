SELECT row_number() OVER (
           ORDER BY count(*) DESC, pickup_location, dropoff_location
       )::INTEGER AS rank,
       pickup_location, dropoff_location,
       count(*) AS trip_count,
       count(*) / sum(count(*)) OVER () AS share
FROM city_year
WHERE pickup_location <> dropoff_location
GROUP BY pickup_location, dropoff_location
QUALIFY rank <= 5

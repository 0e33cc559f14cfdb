SELECT row_number() OVER (ORDER BY count(*) DESC, dropoff_location)::INTEGER AS rank,
       dropoff_location AS location, count(*) AS trip_count
FROM csv_year
WHERE at_night AND ends_in_city
GROUP BY dropoff_location
QUALIFY rank <= 5

SELECT month, dropoff_location AS location, count(*) AS trip_count
FROM csv_year
WHERE at_night AND ends_in_city
GROUP BY ALL

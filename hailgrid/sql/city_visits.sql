-- A pickup and a dropoff visit for each of the year's city trips.
SELECT month, at_night, 'PICKUP' AS endpoint, pickup_location AS location, at4[1] AS x, at4[2] AS y
FROM city_year
UNION ALL
SELECT month, at_night, 'DROPOFF', dropoff_location, at4[3], at4[4]
FROM city_year

WITH counted AS (
    SELECT * FROM city_year
    UNION ALL BY NAME
    SELECT * FROM placed_deliveries WHERE year = 2013 AND in_city
), visits AS (
    SELECT month, delivery_id, unnest(['PICKUP', 'DROPOFF']) AS endpoint,
           unnest([pickup_location, dropoff_location]) AS location
    FROM counted
)
SELECT month, endpoint, location, count(*) AS trip_count, count(delivery_id) AS added_count
FROM visits
GROUP BY ALL

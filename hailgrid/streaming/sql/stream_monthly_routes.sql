SELECT year, month, route, count(*) AS trip_count, max(fare_amount) FILTER (paid) AS max_fare
FROM placed_deliveries
WHERE year IS NOT NULL AND routed
GROUP BY ALL

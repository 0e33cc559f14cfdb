WITH paid_trips AS (
    SELECT trip_key, pickup_datetime, array_to_string(at2, ',') AS corridor, fare_amount
    FROM city_year
    WHERE paid
), corridors AS (
    SELECT corridor,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS median_fare,
           count(*) AS corridor_trip_count
    FROM paid_trips
    GROUP BY corridor
)
SELECT *, CASE WHEN fare_amount > 4 * median_fare THEN 'high'
               WHEN fare_amount < median_fare / 4 THEN 'low' END AS kind
FROM paid_trips JOIN corridors USING (corridor)
WHERE corridor_trip_count >= 5 AND kind IS NOT NULL

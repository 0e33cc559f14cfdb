WITH counts AS (
    SELECT (pickup_datetime - INTERVAL 3 HOURS)::DATE AS evening, dropoff_location AS location,
           count(*) AS trip_count
    FROM placed_deliveries
    WHERE on_time AND at_night AND ends_in_city
    GROUP BY ALL
)
SELECT evening,
       row_number() OVER (PARTITION BY evening ORDER BY trip_count DESC, location)::INTEGER AS rank,
       location, trip_count,
       sum(trip_count) OVER (PARTITION BY evening)::BIGINT AS evening_trip_count
FROM counts
QUALIFY rank <= 5

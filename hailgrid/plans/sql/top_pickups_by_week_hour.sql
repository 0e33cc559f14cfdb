WITH counts AS (
    SELECT isodow(pickup_datetime)::INTEGER AS weekday, hour, pickup_location AS location,
           count(*) AS trip_count
    FROM city_year
    GROUP BY ALL
)
SELECT weekday, hour,
       row_number() OVER (
           PARTITION BY weekday, hour ORDER BY trip_count DESC, location
       )::INTEGER AS rank,
       location, trip_count,
       sum(trip_count) OVER (PARTITION BY weekday, hour)::BIGINT AS slot_trip_count
FROM counts
QUALIFY rank <= 5

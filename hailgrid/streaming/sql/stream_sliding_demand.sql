SELECT time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - quarters * INTERVAL 15 MINUTES
           AS window_start,
       array_to_string(at2[1:2], ',') AS cell,
       count(*) AS trip_count,
       coalesce(sum(fare_amount) FILTER (paid), 0) AS total_fare
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM placed_deliveries WHERE on_time AND in_city)
GROUP BY ALL

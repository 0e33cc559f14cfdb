WITH paid_trips AS (
    SELECT * FROM placed_history WHERE year = 2013 AND routed AND paid
), leaders AS (
    SELECT row_number() OVER (ORDER BY max(fare_amount) DESC, route)::INTEGER AS rank,
           route, max(fare_amount) AS max_fare, count(*) AS route_trip_count
    FROM paid_trips
    GROUP BY route
    QUALIFY rank <= 5
)
SELECT leaders.*, trip_key, pickup_datetime, fare_amount, fare_amount = max_fare AS is_record
FROM leaders JOIN paid_trips USING (route)

-- In 2013, New York was four hours behind UTC from 10 March to 3 November, and otherwise five.
WITH timed AS (
    SELECT *, pickup_datetime - INTERVAL 1 HOUR * CASE
        WHEN pickup_datetime >= '2013-03-10 07:00' AND pickup_datetime < '2013-11-03 06:00' THEN 4
        ELSE 5 END AS local_clock
    FROM placed_history
    WHERE ends_in_city
), counts AS (
    SELECT dropoff_location AS location,
           count(*) FILTER (
               year(local_clock) = 2013 AND hour(local_clock) NOT BETWEEN 3 AND 19
           ) AS trip_count,
           count(*) FILTER (year = 2013 AND at_night) AS utc_trip_count
    FROM timed
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY trip_count DESC, location)::INTEGER AS rank, *
FROM counts
WHERE trip_count > 0
QUALIFY rank <= 5

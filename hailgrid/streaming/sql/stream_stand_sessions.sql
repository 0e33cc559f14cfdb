WITH pickups AS (
    SELECT pickup_location AS location, pickup_datetime AS t,
           t > lag(t) OVER (PARTITION BY pickup_location ORDER BY t) + INTERVAL 15 MINUTES AS breaks
    FROM placed_deliveries
    WHERE on_time AND in_city
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY location ORDER BY t) AS spell FROM pickups
)
SELECT location, min(t) AS session_start, max(t) AS session_end, count(*) AS trip_count
FROM numbered
GROUP BY location, spell

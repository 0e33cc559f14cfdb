WITH pickups AS (
    SELECT pickup_location AS location, pickup_datetime AS t FROM city_year
), loads AS (
    SELECT *, (
        SELECT count(*) FROM pickups other
        WHERE other.location = own.location
          AND other.t >= own.t AND other.t < own.t + INTERVAL 1 HOUR
    ) AS n
    FROM pickups own
)
SELECT location, count(*) AS trip_count, max(n) AS peak_count,
       first(t ORDER BY n DESC, t) AS peak_start
FROM loads
GROUP BY location

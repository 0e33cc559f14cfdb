WITH RECURSIVE cells AS (
    SELECT location, x, y, count(*) AS trip_count
    FROM city_visits
    WHERE endpoint = 'PICKUP'
    GROUP BY ALL
), pointers AS (
    SELECT own.location,
           first(other.location ORDER BY other.trip_count DESC, other.location) AS uphill
    FROM (SELECT *, unnest([x - 0.0001, x, x + 0.0001]) AS near_x FROM cells) own
    JOIN cells other ON own.near_x = other.x AND abs(own.y - other.y) <= 0.0001
    GROUP BY own.location
), climb AS (
    SELECT location, trip_count, location AS reached, 0 AS hops FROM cells
    UNION ALL
    SELECT climb.location, trip_count, uphill, hops + 1
    FROM climb JOIN pointers ON pointers.location = reached
    WHERE uphill <> reached
), summits AS (
    SELECT location, trip_count, arg_max(reached, hops) AS peak, max(hops) AS hops
    FROM climb
    GROUP BY ALL
)
SELECT *, sum(trip_count) OVER (PARTITION BY peak)::BIGINT AS basin_trip_count FROM summits

WITH RECURSIVE busy AS (
    SELECT dropoff_location AS location, at4[3] AS x, at4[4] AS y, count(*) AS trip_count
    FROM placed_history
    WHERE year = 2013 AND at_night AND ends_in_city
    GROUP BY ALL
    HAVING count(*) >= 2
), touching AS (
    SELECT own.location, other.location AS neighbour
    FROM (SELECT *, unnest([x - 0.0001, x, x + 0.0001]) AS near_x FROM busy) own
    JOIN busy other ON own.near_x = other.x AND abs(own.y - other.y) <= 0.0001
), connected AS (
    SELECT location, location AS reached FROM busy
    UNION
    SELECT connected.location, neighbour FROM connected JOIN touching ON touching.location = reached
), members AS (
    SELECT location, trip_count, min(reached) AS district
    FROM busy JOIN connected USING (location)
    GROUP BY ALL
)
SELECT *,
       count(*) OVER (PARTITION BY district) AS district_size,
       sum(trip_count) OVER (PARTITION BY district)::BIGINT AS district_trip_count
FROM members

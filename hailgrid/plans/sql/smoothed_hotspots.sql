WITH cells AS (
    SELECT endpoint, location, x, y, count(*) AS trip_count FROM city_visits GROUP BY ALL
), adjacent AS (
    SELECT own.*, other.location AS neighbour, other.trip_count AS neighbour_count
    FROM (SELECT *, unnest([x - 0.0001, x, x + 0.0001]) AS near_x FROM cells) own
    JOIN cells other
      ON own.endpoint = other.endpoint AND own.near_x = other.x AND abs(own.y - other.y) <= 0.0001
), areas AS (
    SELECT endpoint, location, trip_count, sum(neighbour_count)::BIGINT AS area_count
    FROM adjacent
    GROUP BY ALL
), peaks AS (
    SELECT adjacent.endpoint, adjacent.location
    FROM adjacent JOIN areas ON areas.endpoint = adjacent.endpoint AND areas.location = neighbour
    GROUP BY ALL
    HAVING first(neighbour ORDER BY area_count DESC, neighbour) = adjacent.location
)
SELECT endpoint,
       row_number() OVER (
           PARTITION BY endpoint ORDER BY area_count DESC, location
       )::INTEGER AS rank,
       location, trip_count, area_count
FROM areas JOIN peaks USING (endpoint, location)
QUALIFY rank <= 5

-- Each pickup ends in the largest of its squares that is not split.
WITH pickups AS (
    SELECT row_number() OVER () AS pickup,
           (pickup_longitude::VARCHAR::DECIMAL(20, 6) * 1000000)::BIGINT AS x,
           (pickup_latitude::VARCHAR::DECIMAL(20, 6) * 1000000)::BIGINT AS y
    FROM city_year
), squares AS (
    SELECT pickup, x - (x + 75000000) % side AS x_min, y - (y - 39000000) % side AS y_min, side
    FROM (SELECT *, 128::BIGINT << unnest(range(16)) AS side FROM pickups)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY x_min, y_min, side) AS trip_count FROM squares
)
SELECT DISTINCT x_min, y_min, side, trip_count
FROM counted
WHERE side = 128 OR trip_count <= (SELECT count(*) FROM pickups) / 200
QUALIFY side = max(side) OVER (PARTITION BY pickup)

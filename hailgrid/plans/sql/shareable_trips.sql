WITH different AS (
    SELECT array_to_string(at3, ',') AS corridor, pickup_datetime
    FROM (SELECT DISTINCT * FROM city_year)
), partnered AS (
    SELECT corridor, count(*) OVER (
        PARTITION BY corridor ORDER BY pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
    ) - 1 AS partners
    FROM different
)
SELECT corridor,
       count(*) AS trip_count,
       (sum(partners) // 2)::BIGINT AS pair_count,
       count(*) FILTER (partners > 0) AS shareable_count
FROM partnered
GROUP BY corridor
HAVING count(*) > 1

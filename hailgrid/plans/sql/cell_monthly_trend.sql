WITH counts AS (
    SELECT pickup_block AS cell, month, count(*) AS pickups FROM city_year GROUP BY ALL
), calendar AS (
    SELECT cell, unnest(range(1, 13))::INTEGER AS month FROM (SELECT DISTINCT cell FROM counts)
), filled AS (
    SELECT cell, month, coalesce(pickups, 0) AS trip_count
    FROM calendar LEFT JOIN counts USING (cell, month)
)
SELECT *,
       trip_count - lag(trip_count) OVER in_time AS change,
       (sum(trip_count) OVER in_time)::BIGINT AS running_count,
       CASE WHEN trip_count > 0
            THEN rank() OVER (PARTITION BY month ORDER BY trip_count DESC)::INTEGER END AS rank
FROM filled
WINDOW in_time AS (PARTITION BY cell ORDER BY month)

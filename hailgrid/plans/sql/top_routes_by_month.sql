WITH monthly AS (
    SELECT month, route, count(*) AS trip_count, max(fare_amount) FILTER (paid) AS max_fare
    FROM placed_history
    WHERE year = 2013 AND routed
    GROUP BY ALL
), entries AS (
    SELECT *, 'popular' AS ranking, trip_count::DOUBLE AS measure FROM monthly
    UNION ALL
    SELECT *, 'expensive', max_fare FROM monthly WHERE max_fare IS NOT NULL
)
SELECT month, ranking,
       row_number() OVER (
           PARTITION BY month, ranking ORDER BY measure DESC, route
       )::INTEGER AS rank,
       route, trip_count, max_fare
FROM entries
QUALIFY rank <= 5

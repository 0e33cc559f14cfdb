WITH before AS (
    SELECT month, route, max(fare_amount) AS old_max_fare
    FROM placed_history
    WHERE year = 2013 AND routed AND paid
    GROUP BY ALL
), after AS (
    SELECT month, route, max(fare_amount) AS new_max_fare
    FROM placed_amended_history
    WHERE year = 2013 AND routed AND paid
    GROUP BY ALL
)
SELECT month, route, old_max_fare, new_max_fare
FROM before FULL JOIN after USING (month, route)
WHERE old_max_fare IS DISTINCT FROM new_max_fare

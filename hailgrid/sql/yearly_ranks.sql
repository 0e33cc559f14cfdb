-- Every place of every ranking in every pickup year of the history, with its rank.
WITH measures AS (
    SELECT year, 'routes' AS ranking, route AS place, count(*)::DOUBLE AS measure
    FROM placed_history WHERE routed GROUP BY ALL
    UNION ALL
    SELECT year, 'fares', route, max(fare_amount)
    FROM placed_history WHERE routed AND paid GROUP BY ALL
    UNION ALL
    SELECT year, 'pickups', pickup_location, count(*)
    FROM placed_history WHERE in_city GROUP BY ALL
    UNION ALL
    SELECT year, 'dropoffs', dropoff_location, count(*)
    FROM placed_history WHERE in_city GROUP BY ALL
    UNION ALL
    SELECT year, 'nightlife', dropoff_location, count(*)
    FROM placed_history WHERE ends_in_city AND at_night GROUP BY ALL
)
SELECT year, ranking,
       row_number() OVER (PARTITION BY year, ranking ORDER BY measure DESC, place)::INTEGER AS rank,
       place, measure
FROM measures
WHERE year IS NOT NULL

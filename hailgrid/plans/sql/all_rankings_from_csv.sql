WITH measures AS (
    SELECT 'routes' AS ranking, route AS place, count(*)::DOUBLE AS measure
    FROM csv_year WHERE routed GROUP BY ALL
    UNION ALL
    SELECT 'fares', route, max(fare_amount) FROM csv_year WHERE routed AND paid GROUP BY ALL
    UNION ALL
    SELECT 'pickups', pickup_location, count(*) FROM csv_year WHERE in_city GROUP BY ALL
    UNION ALL
    SELECT 'dropoffs', dropoff_location, count(*) FROM csv_year WHERE in_city GROUP BY ALL
    UNION ALL
    SELECT 'nightlife', dropoff_location, count(*)
    FROM csv_year WHERE ends_in_city AND at_night GROUP BY ALL
)
SELECT ranking,
       row_number() OVER (PARTITION BY ranking ORDER BY measure DESC, place)::INTEGER AS rank,
       place, measure
FROM measures
QUALIFY rank <= 5

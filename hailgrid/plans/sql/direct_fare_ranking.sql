SELECT row_number() OVER (ORDER BY max(fare_amount) DESC, route)::INTEGER AS rank,
       route, max(fare_amount) AS max_fare
FROM placed_history
WHERE year = 2013 AND routed AND paid
GROUP BY route
QUALIFY rank <= 5

SELECT row_number() OVER (ORDER BY count(*) DESC, route)::INTEGER AS rank,
       route, count(*) AS trip_count
FROM placed_history
WHERE year = 2013 AND routed
GROUP BY route
QUALIFY rank <= 5

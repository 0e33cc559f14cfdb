SELECT endpoint,
       row_number() OVER (PARTITION BY endpoint ORDER BY count(*) DESC, location)::INTEGER AS rank,
       location, count(*) AS trip_count
FROM city_visits
GROUP BY endpoint, location
QUALIFY rank <= 5

SELECT CASE WHEN at_night THEN 'night' ELSE 'day' END AS period,
       location,
       count(*) FILTER (endpoint = 'PICKUP') AS pickup_count,
       count(*) FILTER (endpoint = 'DROPOFF') AS dropoff_count,
       dropoff_count - pickup_count AS net_inflow
FROM city_visits
GROUP BY at_night, location

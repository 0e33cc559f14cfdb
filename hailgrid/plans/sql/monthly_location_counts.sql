SELECT month, endpoint, location, count(*) AS trip_count FROM csv_visits GROUP BY ALL

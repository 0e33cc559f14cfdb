SELECT month, route, count(*) AS trip_count FROM csv_year WHERE routed GROUP BY ALL

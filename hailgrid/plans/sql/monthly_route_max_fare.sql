SELECT month, route, max(fare_amount) AS max_fare FROM csv_year WHERE routed AND paid GROUP BY ALL

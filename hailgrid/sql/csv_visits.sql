-- A pickup and a dropoff visit for each of the raw lines' city trips of 2013.
SELECT month, 'PICKUP' AS endpoint, pickup_location AS location FROM csv_year WHERE in_city
UNION ALL
SELECT month, 'DROPOFF', dropoff_location FROM csv_year WHERE in_city

SELECT month - 1 AS file_index,
       row_number() OVER (PARTITION BY month ORDER BY dropoff_location) AS line_number,
       printf('%02d__%s', month, dropoff_location) || chr(9) || count(*) AS line
FROM placed_history
WHERE year = 2013 AND at_night AND ends_in_city
GROUP BY month, dropoff_location

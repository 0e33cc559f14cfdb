SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (is_header) AS header_count,
       count(*) FILTER (is_short AND NOT is_header) AS short_count,
       count(*) FILTER (loaded) AS loaded_count,
       count(*) FILTER (loaded AND list_count([
           fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
       ]) = 5) AS numeric_count,
       count(year + month) FILTER (loaded) AS dated_count
FROM (SELECT *, NOT is_header AND NOT is_short AS loaded FROM csv_values)
GROUP BY file_name

SELECT * EXCLUDE (file_name, line, year, month, hour, is_header, is_short)
FROM csv_trips
WHERE list_count([pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude]) = 4

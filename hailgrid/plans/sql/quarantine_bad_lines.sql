SELECT line_id, file_name, line,
       CASE WHEN is_short THEN 'short'
            WHEN year + month + hour IS NULL THEN 'bad_time'
            WHEN len([x FOR x IN degrees IF abs(x) < 1e13]) < 4 THEN 'bad_coordinate'
            WHEN NOT routed THEN 'zero_coordinate'
            WHEN NOT in_city THEN 'outside_box'
            WHEN NOT paid THEN 'bad_fare' END AS reason
FROM placed_csv_values
WHERE NOT is_header AND reason IS NOT NULL

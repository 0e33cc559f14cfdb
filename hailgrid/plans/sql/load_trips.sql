SELECT * EXCLUDE (line_id, file_name, line, is_header, is_short) FROM csv_trips

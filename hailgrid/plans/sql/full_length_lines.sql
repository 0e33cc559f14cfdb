SELECT * EXCLUDE (file_name, line, year, month, hour, is_header, is_short)
FROM csv_fields
WHERE NOT is_short

SELECT line_id, pickup_datetime, year, month, hour FROM csv_fields

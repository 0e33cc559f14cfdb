-- Every raw line with its eight fields as text and the time parts cut from its third.
SELECT
    line_id, file_name, line,
    nullif(field[1], '') AS trip_key,
    nullif(field[2], '') AS fare_amount,
    nullif(field[3], '') AS pickup_datetime,
    nullif(field[4], '') AS pickup_longitude,
    nullif(field[5], '') AS pickup_latitude,
    nullif(field[6], '') AS dropoff_longitude,
    nullif(field[7], '') AS dropoff_latitude,
    nullif(field[8], '') AS passenger_count,
    TRY_CAST(regexp_extract(field[3], '^([0-9]{4})', 1) AS INTEGER) AS year,
    TRY_CAST(regexp_extract(field[3], '(?s)^.{5}(0[1-9]|1[0-2])', 1) AS INTEGER) AS month,
    TRY_CAST(regexp_extract(field[3], '(?s)^.{11}([01][0-9]|2[0-3])', 1) AS INTEGER) AS hour,
    lower(field[1]) = 'key' AS is_header,
    len(string_split(rtrim(line, ','), ',')) < 7 AS is_short
FROM (SELECT *, string_split(line, ',') AS field FROM trip_lines)

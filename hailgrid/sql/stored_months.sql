-- The readable lines of the stored monthly results.
SELECT
    line_id,
    layout,
    TRY_CAST(regexp_extract(piece[1], '^(0[1-9]|1[0-2])$') AS INTEGER) AS month,
    CASE WHEN layout = 'locations' THEN piece[2] END AS endpoint,
    CASE WHEN layout = 'locations' THEN piece[3] ELSE piece[2] END AS place,
    trip_count,
    max_fare
FROM stored_values
WHERE stage = 'monthly' AND piece[2] <> '' AND place <> ''

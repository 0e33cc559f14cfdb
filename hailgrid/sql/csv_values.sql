-- Every raw line with its fields typed, null where they cannot be read.
SELECT
    * EXCLUDE (number) REPLACE (
        number[1] AS fare_amount,
        number[2] AS pickup_longitude,
        number[3] AS pickup_latitude,
        number[4] AS dropoff_longitude,
        number[5] AS dropoff_latitude,
        CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
              AND year > 0 AND hour IS NOT NULL
             THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS pickup_datetime,
        TRY_CAST(regexp_extract(passenger_count, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1)
                 AS INTEGER) AS passenger_count
    )
FROM (
    SELECT *, [
        CASE WHEN isfinite(x) THEN x END FOR x IN [
            TRY_CAST(regexp_extract(
                text, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
            ) AS DOUBLE)
            FOR text IN [
                fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
            ]
        ]
    ] AS number
    FROM csv_fields
)

WITH cells AS (
    SELECT coalesce(year, 0) AS year,
           unnest(['fare_amount', 'pickup_longitude', 'pickup_latitude',
                   'dropoff_longitude', 'dropoff_latitude', 'passenger_count']) AS field,
           unnest([fare_amount, pickup_longitude, pickup_latitude,
                   dropoff_longitude, dropoff_latitude, passenger_count]) AS x
    FROM history
)
SELECT year, field,
       count(*) AS row_count,
       count(*) FILTER (x IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(x)) AS nonfinite_count,
       count(*) FILTER (x = 0) AS zero_count,
       count(DISTINCT x + 0) FILTER (isfinite(x)) AS distinct_count,
       min(x) FILTER (isfinite(x)) AS min_value,
       max(x) FILTER (isfinite(x)) AS max_value
FROM cells
GROUP BY ALL

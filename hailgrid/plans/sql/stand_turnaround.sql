WITH gaps AS (
    SELECT own.pickup_location AS location,
           (epoch_us(own.pickup_datetime) - epoch_us(earlier.pickup_datetime)) / 1e6 AS gap
    FROM city_year own ASOF LEFT JOIN city_year earlier
      ON own.pickup_location = earlier.dropoff_location
     AND own.pickup_datetime > earlier.pickup_datetime
)
SELECT location,
       count(*) AS pickup_count,
       count(*) FILTER (gap <= 7200) AS matched_count,
       avg(gap) FILTER (gap <= 7200) AS mean_gap_seconds
FROM gaps
GROUP BY location

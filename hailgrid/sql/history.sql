-- The trip history with its time parts.
SELECT
    *,
    year(pickup_datetime)::INTEGER AS year,
    month(pickup_datetime)::INTEGER AS month,
    hour(pickup_datetime)::INTEGER AS hour
FROM trips

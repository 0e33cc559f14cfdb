-- The feed with its time parts and delays.
SELECT
    *,
    year(pickup_datetime)::INTEGER AS year,
    month(pickup_datetime)::INTEGER AS month,
    hour(pickup_datetime)::INTEGER AS hour,
    (epoch_us(received_at) - epoch_us(pickup_datetime)) / 1e6 AS delay,
    delay BETWEEN 0 AND 6 * 3600 AS on_time
FROM trip_feed

SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS delivery_count,
       count(*) FILTER (delay IS NULL) AS untimed_count,
       count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (on_time) AS on_time_count,
       count(*) FILTER (delay > 6 * 3600) AS late_count,
       max(delay) AS max_delay_seconds,
       count(*) FILTER (
           len([x FOR x IN degrees IF x <> 0 AND NOT isnan(x)]) < 4
       ) AS no_position_count,
       count(*) FILTER (NOT paid) AS bad_fare_count
FROM placed_deliveries
GROUP BY ALL

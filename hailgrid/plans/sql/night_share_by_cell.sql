SELECT dropoff_block AS cell,
       count(*) AS trip_count,
       count(*) FILTER (at_night) AS night_count,
       night_count / trip_count AS night_share,
       night_share / nullif(sum(night_count) OVER () / sum(trip_count) OVER (), 0) AS lift
FROM placed_history
WHERE year = 2013 AND ends_in_city
GROUP BY dropoff_block

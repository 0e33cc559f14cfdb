SELECT year,
       CASE WHEN at_night THEN 'night' ELSE 'day' END AS period,
       floor(km)::INTEGER AS km_band,
       count(*) AS trip_count,
       avg(fare_amount) AS mean_fare,
       avg(km) AS mean_km,
       sum(fare_amount) / nullif(sum(km), 0) AS fare_per_km
FROM placed_history
WHERE year IS NOT NULL AND in_city AND paid
GROUP BY ALL

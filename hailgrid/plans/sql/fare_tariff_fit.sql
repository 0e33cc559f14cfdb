SELECT year,
       count(*) AS trip_count,
       avg(fare_amount) AS mean_fare,
       CASE WHEN max(km) - min(km) >= 0.001 THEN regr_intercept(fare_amount, km) END AS base_fare,
       CASE WHEN max(km) - min(km) >= 0.001 THEN regr_slope(fare_amount, km) END AS per_km
FROM placed_history
WHERE year IS NOT NULL AND paid AND km BETWEEN 0.1 AND 30
GROUP BY year

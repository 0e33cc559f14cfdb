SELECT trip_key, fare_amount, year, month, hour,
       CASE WHEN routed THEN route END AS route,
       CASE WHEN starts_in_city THEN pickup_location END AS pickup_location,
       CASE WHEN ends_in_city THEN dropoff_location END AS dropoff_location,
       (year = 2013 AND routed) IS TRUE AS in_routes,
       (year = 2013 AND routed AND paid) IS TRUE AS in_fares,
       (year = 2013 AND in_city) IS TRUE AS in_locations,
       (year = 2013 AND ends_in_city AND at_night) IS TRUE AS in_nightlife
FROM placed_history

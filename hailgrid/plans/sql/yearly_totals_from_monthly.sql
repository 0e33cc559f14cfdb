SELECT layout, concat_ws('__', endpoint, place) AS total_key,
       sum(trip_count)::BIGINT AS trip_count, max(max_fare) AS max_fare
FROM stored_months
GROUP BY ALL

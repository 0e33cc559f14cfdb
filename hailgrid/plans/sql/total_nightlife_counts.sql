SELECT place AS location, sum(trip_count)::BIGINT AS trip_count
FROM stored_months
WHERE layout = 'nightlife'
GROUP BY ALL

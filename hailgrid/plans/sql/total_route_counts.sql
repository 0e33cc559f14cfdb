SELECT place AS route, sum(trip_count)::BIGINT AS trip_count
FROM stored_months
WHERE layout = 'routes'
GROUP BY ALL

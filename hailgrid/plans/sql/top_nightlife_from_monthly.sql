SELECT row_number() OVER (ORDER BY sum(trip_count) DESC, place)::INTEGER AS rank,
       place AS location, sum(trip_count)::BIGINT AS trip_count
FROM stored_months
WHERE layout = 'nightlife'
GROUP BY place
QUALIFY rank <= 5

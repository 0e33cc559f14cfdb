SELECT row_number() OVER (ORDER BY max(max_fare) DESC, place)::INTEGER AS rank,
       place AS route, max(max_fare) AS max_fare
FROM stored_months
WHERE layout = 'fares'
GROUP BY place
QUALIFY rank <= 5

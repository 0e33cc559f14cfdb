SELECT place AS route, max(max_fare) AS max_fare
FROM stored_months
WHERE layout = 'fares'
GROUP BY ALL

SELECT whole_key AS route, max_fare FROM stored_values WHERE stage = 'total' AND layout = 'fares'

SELECT month, endpoint, place AS location, trip_count FROM stored_months WHERE layout = 'locations'

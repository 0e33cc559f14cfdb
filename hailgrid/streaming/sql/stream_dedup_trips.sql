SELECT * FROM trip_feed
QUALIFY coalesce(trip_key, '') = ''
     OR row_number() OVER (PARTITION BY trip_key ORDER BY received_at, delivery_id) = 1

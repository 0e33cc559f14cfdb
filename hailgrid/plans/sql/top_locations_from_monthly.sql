SELECT endpoint,
       row_number() OVER (
           PARTITION BY endpoint ORDER BY sum(trip_count) DESC, place
       )::INTEGER AS rank,
       place AS location, sum(trip_count)::BIGINT AS trip_count
FROM stored_months
WHERE endpoint IN ('PICKUP', 'DROPOFF')
GROUP BY endpoint, place
QUALIFY rank <= 5

WITH judged AS (
    SELECT *, [
        CASE WHEN (isfinite(p.x) AND isfinite(p.y) AND p.x <> 0 AND p.y <> 0) IS NOT TRUE
                 THEN {status: 'missing', x: p.x, y: p.y}
             WHEN p.x BETWEEN -75 AND -72 AND p.y BETWEEN 39 AND 42
                 THEN {status: 'ok', x: p.x, y: p.y}
             WHEN p.y BETWEEN -75 AND -72 AND p.x BETWEEN 39 AND 42
                 THEN {status: 'swapped', x: p.y, y: p.x}
             WHEN abs(p.x) BETWEEN 72 AND 75 AND abs(p.y) BETWEEN 39 AND 42
                 THEN {status: 'sign', x: -abs(p.x), y: abs(p.y)}
             WHEN (p.x BETWEEN -75 AND -72 OR p.x / 10 BETWEEN -75 AND -72)
              AND (p.y BETWEEN 39 AND 42 OR p.y / 10 BETWEEN 39 AND 42)
                 THEN {status: 'decimal',
                       x: if(p.x < -75, p.x / 10, p.x), y: if(p.y > 42, p.y / 10, p.y)}
             ELSE {status: 'outside', x: p.x, y: p.y} END
        FOR p IN [{x: pickup_longitude, y: pickup_latitude},
                  {x: dropoff_longitude, y: dropoff_latitude}]
    ] AS ends
    FROM trips
)
SELECT trip_key, fare_amount, pickup_datetime,
       ends[1].x AS pickup_longitude, ends[1].y AS pickup_latitude,
       ends[2].x AS dropoff_longitude, ends[2].y AS dropoff_latitude,
       passenger_count, ends[1].status AS pickup_status, ends[2].status AS dropoff_status
FROM judged

WITH snapped AS (
    SELECT month, unnest([2, 3, 4]) AS decimals,
           unnest([at2::VARCHAR[], at3::VARCHAR[], at4::VARCHAR[]]) AS ends
    FROM city_year
), visits AS (
    SELECT month, decimals, unnest(['PICKUP', 'DROPOFF']) AS endpoint,
           unnest([array_to_string(ends[1:2], ','), array_to_string(ends[3:4], ',')]) AS cell
    FROM snapped
)
SELECT decimals, coalesce(visits.month, 0) AS month, endpoint, cell, count(*) AS trip_count
FROM visits
GROUP BY decimals, endpoint, cell, ROLLUP (visits.month)

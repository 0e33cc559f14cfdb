WITH snapped AS (
    SELECT unnest([2, 3, 4, 5]) AS decimals,
           unnest([at2::VARCHAR[], at3::VARCHAR[], at4::VARCHAR[], at5::VARCHAR[]]) AS ends
    FROM placed_history
    WHERE year = 2013 AND routed
), counts AS (
    SELECT decimals, ends, count(*) AS n FROM snapped GROUP BY ALL
)
SELECT decimals,
       sum(n)::BIGINT AS trip_count,
       count(*) AS route_count,
       count(*) FILTER (n = 1) AS single_trip_routes,
       coalesce(sum(n) FILTER (ends[1:2] = ends[3:4]), 0)::BIGINT AS same_place_trips,
       first(array_to_string(ends, ',') ORDER BY n DESC, array_to_string(ends, ',')) AS top_route,
       max(n) AS top_trip_count
FROM counts
GROUP BY decimals

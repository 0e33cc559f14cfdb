SELECT row_number() OVER from_top AS rank,
       route,
       count(*) AS trip_count,
       (sum(count(*)) OVER from_top)::BIGINT AS cumulative_count,
       cumulative_count / sum(count(*)) OVER () AS cumulative_share
FROM placed_history
WHERE year = 2013 AND routed
GROUP BY route
WINDOW from_top AS (ORDER BY count(*) DESC, route)

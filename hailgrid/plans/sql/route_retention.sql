WITH travelled AS (
    SELECT year, route, count(*) AS n
    FROM placed_history
    WHERE routed AND year IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *,
           EXISTS (FROM travelled e WHERE e.route = t.route AND e.year = t.year - 1) AS kept,
           NOT EXISTS (FROM travelled e WHERE e.route = t.route AND e.year < t.year) AS is_new
    FROM travelled t
)
SELECT year,
       count(*) AS route_count,
       count(*) FILTER (kept) AS kept_count,
       count(*) FILTER (is_new) AS new_count,
       (SELECT count(*) FROM travelled e WHERE e.year = marked.year - 1) - kept_count AS lost_count,
       coalesce(sum(n) FILTER (kept), 0) / sum(n) AS kept_trip_share
FROM marked
GROUP BY year

WITH ranked AS (
    SELECT month, endpoint, location, count(*) AS visits,
           row_number() OVER (PARTITION BY month, endpoint ORDER BY count(*) DESC, location) AS rank
    FROM city_visits
    GROUP BY month, endpoint, location
), spots AS (
    SELECT endpoint, location, list(month) FILTER (rank <= 100) AS months,
           min(rank)::INTEGER AS best_rank, sum(visits)::BIGINT AS trip_count
    FROM ranked
    GROUP BY ALL
)
SELECT endpoint, location,
       len(months)::INTEGER AS months_in_top,
       list_max([
           len([n FOR n IN range(1, 13) IF list_has_all(months, range(m, m + n))]) FOR m IN months
       ])::INTEGER AS longest_streak,
       best_rank, trip_count
FROM spots
WHERE best_rank <= 100

WITH RECURSIVE flows AS (
    SELECT pickup_block AS origin, dropoff_block AS cell, count(*) AS n FROM city_year GROUP BY ALL
), cells AS (
    SELECT cell, sum(leaving)::BIGINT AS pickup_count, sum(arriving)::BIGINT AS dropoff_count
    FROM (
        SELECT cell, 0 AS leaving, n AS arriving FROM flows
        UNION ALL
        SELECT origin, n, 0 FROM flows
    )
    GROUP BY cell
), walk AS (
    SELECT *, 1 / count(*) OVER () AS score, 0 AS step FROM cells
    UNION ALL
    SELECT cell, pickup_count, dropoff_count,
           coalesce(ridden, 0)
           + avg(score * CASE WHEN pickup_count > 0 THEN 0.15 ELSE 1 END) OVER (),
           step + 1
    FROM walk LEFT JOIN (
        SELECT flows.cell, sum(0.85 * score * n / pickup_count) AS ridden
        FROM walk JOIN flows ON walk.cell = origin
        GROUP BY flows.cell
    ) USING (cell)
    WHERE step < 20
)
SELECT * EXCLUDE (step) FROM walk WHERE step = 20

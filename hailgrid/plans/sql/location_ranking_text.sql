WITH leaders AS (
    SELECT endpoint, location, count(*) AS n
    FROM city_visits
    GROUP BY endpoint, location
    QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY count(*) DESC, location) <= 5
)
SELECT row_number() OVER (ORDER BY endpoint, n DESC, location) AS line_number,
       endpoint || ': ' || location || chr(9) || n AS line
FROM leaders

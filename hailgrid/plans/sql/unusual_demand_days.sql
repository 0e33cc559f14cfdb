WITH counts AS (
    SELECT array_to_string(at2[1:2], ',') AS cell, pickup_datetime::DATE AS day, count(*) AS pickups
    FROM city_year
    GROUP BY ALL
), filled AS (
    SELECT cell, day, coalesce(pickups, 0) AS trip_count
    FROM (
        SELECT cell, DATE '2013-01-01' + unnest(range(365))::INTEGER AS day
        FROM (SELECT DISTINCT cell FROM counts)
    ) LEFT JOIN counts USING (cell, day)
), usual AS (
    SELECT cell, day + 7 * weeks AS day, median(trip_count)::DOUBLE AS usual_count
    FROM (SELECT *, unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS weeks FROM filled)
    GROUP BY cell, day + 7 * weeks
)
SELECT *,
       (trip_count - usual_count) / sqrt(usual_count + 1) AS score,
       if(score > 0, 'surge', 'drop') AS kind
FROM filled JOIN usual USING (cell, day)
WHERE abs(score) >= 3

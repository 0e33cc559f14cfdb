WITH marked AS (
    SELECT *, CASE WHEN analysis = 'nightlife' THEN degrees[3:4] ELSE degrees END AS checked
    FROM (
        SELECT *, unnest(['routes', 'fares', 'locations', 'nightlife']) AS analysis
        FROM placed_csv_values
    )
)
SELECT analysis,
       CASE WHEN is_header THEN 'header'
            WHEN is_short THEN 'short'
            WHEN year IS DISTINCT FROM 2013 THEN 'other_year'
            WHEN month IS NULL THEN 'bad_month'
            WHEN analysis = 'nightlife' AND NOT at_night THEN 'not_night'
            WHEN len([x FOR x IN checked IF abs(x) < 1e13]) < len(checked) THEN 'bad_coordinate'
            WHEN len([x FOR x IN checked IF x = 0]) > 0 THEN 'zero_coordinate'
            WHEN analysis = 'locations' AND NOT in_city THEN 'outside_box'
            WHEN analysis = 'nightlife' AND NOT ends_in_city THEN 'outside_box'
            WHEN analysis = 'fares' AND NOT paid THEN 'bad_fare'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count,
       count(*) / (SELECT count(*) FROM trip_lines) AS share
FROM marked
GROUP BY analysis, outcome

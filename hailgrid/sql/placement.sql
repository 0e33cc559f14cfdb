-- Trips with their rounded coordinates, place texts and the outcome of each cleaning rule.
SELECT
    *,
    TRY_CAST(degrees::VARCHAR[] AS DECIMAL(20, 5)[]) AS at5,
    TRY_CAST(degrees::VARCHAR[] AS DECIMAL(20, 4)[]) AS at4,
    TRY_CAST(degrees::VARCHAR[] AS DECIMAL(20, 3)[]) AS at3,
    TRY_CAST(degrees::VARCHAR[] AS DECIMAL(20, 2)[]) AS at2,
    array_to_string(at5, ',') AS route,
    array_to_string(at4[1:2], ',') AS pickup_location,
    array_to_string(at4[3:4], ',') AS dropoff_location,
    array_to_string(at3[1:2], ',') AS pickup_block,
    array_to_string(at3[3:4], ',') AS dropoff_block,
    len([x FOR x IN degrees IF x <> 0 AND abs(x) < 1e13]) = 4 AS routed,
    (degrees[1] BETWEEN -75 AND -72 AND degrees[2] BETWEEN 39 AND 42) IS TRUE AS starts_in_city,
    (degrees[3] BETWEEN -75 AND -72 AND degrees[4] BETWEEN 39 AND 42) IS TRUE AS ends_in_city,
    starts_in_city AND ends_in_city AS in_city,
    (fare_amount > 0 AND fare_amount <= 2000) IS TRUE AS paid,
    (hour >= 20 OR hour <= 2) IS TRUE AS at_night,
    CASE WHEN in_city THEN 2 * 6371 * asin(sqrt(
        sin(radians(degrees[4] - degrees[2]) / 2) ^ 2
        + cos(radians(degrees[2])) * cos(radians(degrees[4]))
        * sin(radians(degrees[3] - degrees[1]) / 2) ^ 2
    )) END AS km
FROM (
    SELECT *, [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude] AS degrees
    FROM $source
)

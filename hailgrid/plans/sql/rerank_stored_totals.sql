WITH entries AS (
    SELECT file_name, layout AS ranking, whole_key AS place,
           coalesce(max_fare, trip_count::DOUBLE) AS measure
    FROM stored_values
    WHERE stage = 'total' AND layout <> 'locations'
    UNION ALL
    SELECT DISTINCT file_name, lower(piece[1]) || 's', piece[2], trip_count
    FROM stored_values
    WHERE stage = 'total' AND layout = 'locations'
      AND piece[1] IN ('PICKUP', 'DROPOFF') AND piece[2] <> ''
)
SELECT file_name, ranking,
       row_number() OVER (
           PARTITION BY file_name, ranking ORDER BY measure DESC, place
       )::INTEGER AS rank,
       place, measure
FROM entries
QUALIFY rank <= 100

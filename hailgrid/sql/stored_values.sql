-- The stored lines, monthly and yearly, that have a key and a value of their layout's type.
SELECT
    *,
    token[1] AS whole_key,
    string_split(token[1], '__') AS piece,
    CASE WHEN layout IN ('routes', 'locations', 'nightlife')
          AND regexp_full_match(token[2], '[+-]?\d+')
         THEN TRY_CAST(token[2] AS BIGINT) END AS trip_count,
    CASE WHEN layout = 'fares'
          AND regexp_full_match(token[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(token[2] AS DOUBLE) END AS max_fare
FROM (
    SELECT *, regexp_extract_all(line, '[^[:space:]]+') AS token
    FROM (
        SELECT 'monthly' AS stage, * FROM monthly_lines
        UNION ALL
        SELECT 'total', * FROM total_lines
    )
)
WHERE trip_count IS NOT NULL OR isfinite(max_fare)

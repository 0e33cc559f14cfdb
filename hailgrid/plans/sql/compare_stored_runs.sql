WITH tokens AS (
    SELECT *, regexp_extract_all(line, '[^[:space:]]+') AS token
    FROM (SELECT 'old' AS side, * FROM old_run_lines UNION ALL SELECT 'new', * FROM new_run_lines)
), keys AS (
    SELECT side, source_id, layout, token[1] AS line_key, count(*) AS lines,
           max(TRY_CAST(token[2] AS DOUBLE)) FILTER (
               layout = 'fares' AND isfinite(TRY_CAST(token[2] AS DOUBLE))
               AND regexp_full_match(token[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS fare,
           sum(TRY_CAST(token[2] AS BIGINT)) FILTER (
               layout <> 'fares' AND regexp_full_match(token[2], '[+-]?\d+')) AS total
    FROM tokens
    WHERE len(token) > 0
    GROUP BY ALL
)
SELECT source_id, layout, line_key,
       CASE WHEN n.lines IS NULL THEN 'missing' WHEN o.lines IS NULL THEN 'extra'
            ELSE 'changed' END AS difference,
       coalesce(o.lines, 0) AS old_line_count,
       coalesce(n.lines, 0) AS new_line_count,
       coalesce(o.fare, o.total::DOUBLE) AS old_value,
       coalesce(n.fare, n.total::DOUBLE) AS new_value
FROM (SELECT * FROM keys WHERE side = 'old') AS o
FULL JOIN (SELECT * FROM keys WHERE side = 'new') AS n USING (source_id, layout, line_key)
WHERE o.lines IS DISTINCT FROM n.lines
   OR o.fare IS DISTINCT FROM n.fare
   OR o.total IS DISTINCT FROM n.total

WITH lines AS (
    SELECT (month - 1) % 8 AS file_index,
           printf('%02d__%s', month, route) || chr(9) || count(*) AS line
    FROM placed_history
    WHERE year = 2013 AND routed
    GROUP BY month, route
)
SELECT file_index, row_number() OVER (PARTITION BY file_index ORDER BY line) AS line_number, line
FROM lines

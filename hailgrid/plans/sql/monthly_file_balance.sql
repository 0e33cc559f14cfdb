WITH dated AS (
    SELECT layout, strlen(line) + 1 AS bytes,
           TRY_CAST(regexp_extract(line, '^[[:space:]]*(0[1-9]|1[0-2])__', 1) AS INTEGER) AS month
    FROM monthly_lines
), sizes AS (
    SELECT layout, files, (month - 1) % files AS file_index, sum(bytes) AS file_bytes
    FROM dated, (VALUES (6), (8), (12), (16)) AS options(files)
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT layout, files,
       count(*)::INTEGER AS filled_files,
       max(file_bytes)::BIGINT AS largest_file_bytes,
       max(file_bytes) / (sum(file_bytes) / files) AS imbalance
FROM sizes
GROUP BY layout, files

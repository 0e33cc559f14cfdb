SELECT layout,
       coalesce(
           TRY_CAST(regexp_extract(line, '^[[:space:]]*(0[1-9]|1[0-2])__', 1) AS INTEGER), 0
       ) AS month,
       count(*) AS row_count,
       sum(strlen(line) + 1)::BIGINT AS text_bytes,
       count(DISTINCT file_name) AS file_count
FROM monthly_lines
GROUP BY ALL

WITH keyed AS (
    SELECT *,
           split_part(line, chr(9), 1) AS line_key,
           TRY_CAST(regexp_extract(line, '^(0[1-9]|1[0-2])__', 1) AS INTEGER) AS month,
           CASE WHEN NOT contains(file_name, '/') THEN
               TRY_CAST(regexp_extract(file_name, '^part-(r-)?(\d{5})(\D|$)', 2) AS INTEGER)
           END AS file_index
    FROM new_run_lines
), ordered AS (
    SELECT *, lag(line_key) OVER (
        PARTITION BY source_id, layout, file_name ORDER BY line_number, line_id) AS previous
    FROM keyed
), files AS (
    SELECT source_id, layout, file_name, file_index,
           count(*) AS line_count,
           count(*) FILTER (month IS NULL) AS undated_count,
           count(month) FILTER (file_index IS NULL OR file_index <> month - 1) AS misplaced_count,
           count(*) FILTER (line_key < previous) AS unsorted_count,
           count(*) - count(DISTINCT line_key) AS repeated_count
    FROM ordered
    GROUP BY ALL
), claimed AS (
    SELECT *, count(file_index) OVER (PARTITION BY source_id, layout, file_index) > 1 AS shares_index
    FROM files
)
SELECT source_id, layout, file_name, file_index, shares_index,
       line_count, undated_count, misplaced_count, unsorted_count, repeated_count,
       NOT shares_index
           AND greatest(undated_count, misplaced_count, unsorted_count, repeated_count) = 0 AS sound
FROM claimed

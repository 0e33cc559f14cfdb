WITH lines AS (
    SELECT doc_id, unnest(list) AS line, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS list FROM documents)
), runs AS (
    SELECT doc_id, place AS first_place, lead(place, 2) OVER down AS last_place,
           [content, lead(content) OVER down, lead(content, 2) OVER down] AS run
    FROM (SELECT *, regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS content FROM lines)
    WHERE content <> ''
    WINDOW down AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM runs
    WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_place) > 1
), cuts AS (
    SELECT DISTINCT doc_id, unnest(range(first_place, last_place + 1)) AS place, true AS cut FROM later
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (cut IS NULL), '')
       END AS text,
       count(line) AS n_lines,
       count(cut) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN cuts USING (doc_id, place)
GROUP BY doc_id

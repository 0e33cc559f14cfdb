-- The typed trips of the raw lines.
SELECT * FROM csv_values WHERE NOT is_header AND NOT is_short

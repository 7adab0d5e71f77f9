-- The lines below each header, with their cells by name if there is one for each name.
-- uses: csv_lines
SELECT folder, table_name, line_no,
       CASE WHEN len(cells) = len(names) THEN map(names, [
           nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN cells
       ]) END AS fields
FROM (
    SELECT folder, table_name, string_split(lines[1], ',') AS names, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM csv_lines
)
WHERE line_no > 1

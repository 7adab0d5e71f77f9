-- The header variants of each CSV table.
-- uses: csv_lines
WITH variants AS (
    SELECT table_name, lines[1] AS header, count(*) AS files, min(folder) AS first_folder
    FROM csv_lines
    WHERE len(lines) > 0
    GROUP BY ALL
)
SELECT *, coalesce((
    SELECT string_agg(DISTINCT name, ',' ORDER BY name)
    FROM (SELECT table_name, unnest(string_split(header, ',')) AS name FROM variants) known
    WHERE known.table_name = v.table_name AND NOT list_contains(string_split(v.header, ','), name)
), '') AS missing_columns
FROM variants v

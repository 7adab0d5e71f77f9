-- Where the rows of each CSV file go.
-- uses: csv_rows
WITH owners AS (
    SELECT folder, first(fields['match_id'] ORDER BY line_no) AS match_id
    FROM csv_rows
    WHERE table_name = 'parse_header' AND fields IS NOT NULL
    GROUP BY folder
), sifted AS (
    SELECT folder, table_name, try_cast(regexp_extract(fields['tick'], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS tick,
           CASE WHEN fields IS NULL THEN 'malformed'
                WHEN fields['match_id'] = match_id THEN 'loaded'
                ELSE 'foreign' END AS outcome
    FROM csv_rows LEFT JOIN owners USING (folder)
)
SELECT folder, table_name, count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       count(*) FILTER (outcome = 'foreign') AS foreign_rows,
       count(*) FILTER (outcome = 'malformed') AS malformed_rows, max(tick) FILTER (outcome = 'loaded') AS last_tick
FROM csv_lines LEFT JOIN sifted USING (folder, table_name)
GROUP BY ALL

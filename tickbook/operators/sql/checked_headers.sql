-- Headers whose date is a real one or null, with its month.
SELECT match_id, map_name, server_name, played AS match_date, strftime(played, '%Y-%m') AS month
FROM (
    SELECT *, CASE WHEN match_date SIMILAR TO '\d{4}-\d{2}-\d{2}' AND match_date NOT LIKE '0000%'
                   THEN try_cast(match_date AS DATE) END AS played
    FROM parse_header
)

-- The first header record of each log.
-- uses: log_events
SELECT file_name, fields['map_name'] AS map_name, fields['server_name'] AS server_name
FROM log_events
WHERE event_name = 'parse_header'
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY seq) = 1

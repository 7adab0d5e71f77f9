-- The event types of each log in order of appearance.
-- uses: log_events
SELECT file_name, event_name, row_number() OVER (PARTITION BY file_name ORDER BY min(seq))::INT AS type_no,
       min(seq) AS first_seq, count(*) AS events
FROM log_events
WHERE event_name NOT IN ('parse_players', 'parse_header')
GROUP BY file_name, event_name

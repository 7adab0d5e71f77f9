-- The hourly table once all lines have arrived.
-- uses: log_events
SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS lines,
       count(*) FILTER (event_name IS NULL) AS invalid_lines, count(DISTINCT file_name) AS logs
FROM (SELECT DISTINCT file_name, seq, landed_at FROM event_log) LEFT JOIN log_events USING (file_name, seq)
GROUP BY ALL

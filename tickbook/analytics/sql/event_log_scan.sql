-- Every line, valid or not.
-- uses: log_events
SELECT file_name, seq, event_name IS NOT NULL AS is_valid, event_name, tick,
       (list_count(map_values(fields)) - 1)::INT AS field_count
FROM (SELECT DISTINCT file_name, seq FROM event_log) LEFT JOIN log_events USING (file_name, seq)

-- The backlog once all recordings and lines have arrived.
SELECT r.file_name, modified_at, count(DISTINCT seq) AS timely_lines, min(landed_at) AS first_line_at,
       timely_lines = 0 AS overdue
FROM recordings r
LEFT JOIN event_log l ON l.file_name = r.file_name || '.jsonl'
    AND landed_at BETWEEN modified_at - INTERVAL 1 HOUR AND modified_at + INTERVAL 24 HOUR
WHERE ends_with(r.file_name, '.dem')
GROUP BY r.file_name, modified_at

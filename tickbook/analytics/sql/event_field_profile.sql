-- How often each field of each event type is filled and zero.
-- uses: log_events
SELECT event_name, entry.key AS field, row_count, count(entry.value) AS filled_rows,
       count(*) FILTER (entry.value IN ('0', '0.0', 'false')) AS zero_rows,
       CASE WHEN filled_rows = 0 THEN 'drop_null' WHEN zero_rows = row_count THEN 'drop_zero' ELSE 'keep' END AS verdict
FROM (SELECT event_name, unnest(map_entries(fields)) AS entry FROM log_events)
JOIN (SELECT event_name, count(*) AS row_count FROM log_events GROUP BY ALL) USING (event_name)
WHERE entry.key <> 'event_name'
GROUP BY 1, 2, 3

-- Rows and surviving columns per accepted match and event type.
-- uses: accepted_events
WITH kept AS (
    SELECT match_id, event_name, row_count, entry.key AS name
    FROM (SELECT match_id, event_name, unnest(map_entries(fields)) AS entry FROM accepted_events)
    JOIN (SELECT match_id, event_name, count(*) AS row_count FROM accepted_events GROUP BY ALL)
        USING (match_id, event_name)
    GROUP BY 1, 2, 3, 4
    HAVING count(entry.value) > 0 AND count(*) FILTER (entry.value IN ('0', '0.0', 'false')) < row_count
)
SELECT match_id, event_name AS table_name, row_count,
       array_to_string(list_sort(list_distinct(list_append(list(name), 'match_id'))), ',') AS column_names
FROM kept
GROUP BY 1, 2, 3

-- The match and status of each log.
-- uses: recording_catalog
WITH logs AS (
    SELECT l.file_name, c.match_id, c.match_date, c.sha256,
           row_number() OVER (PARTITION BY c.sha256 ORDER BY r.modified_at, r.file_name) AS copy_no
    FROM (SELECT DISTINCT file_name FROM event_log) l
    LEFT JOIN recording_catalog c ON c.file_name || '.jsonl' = l.file_name
    LEFT JOIN recordings r ON r.file_name = c.file_name
)
SELECT file_name, match_id, match_date,
       CASE WHEN match_id IS NULL THEN 'no_recording'
            WHEN EXISTS (SELECT 1 FROM recording_catalog c WHERE c.match_id = l.match_id AND c.sha256 <> l.sha256)
                THEN 'collision'
            WHEN copy_no > 1 THEN 'duplicate'
            ELSE 'accepted' END AS status
FROM logs l

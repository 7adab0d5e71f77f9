-- Match ids of more than one recording.
-- uses: recording_catalog
SELECT match_id, count(*) AS files, count(DISTINCT content) AS contents,
       if(contents = 1, 'copies', 'collision') AS kind,
       first(file_name ORDER BY modified_at, file_name) AS first_file,
       sum(if(copy_no > 1, size_bytes, 0))::BIGINT AS spare_bytes
FROM (
    SELECT *, row_number() OVER (PARTITION BY content) AS copy_no
    FROM recording_catalog JOIN recordings USING (file_name)
)
GROUP BY match_id
HAVING count(*) > 1

-- Listed recordings that are not held.
SELECT file_name, server_name, listed_at AS first_listed_at
FROM server_listing ANTI JOIN recordings USING (file_name)
WHERE ends_with(file_name, '.dem')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY listed_at, server_name) = 1

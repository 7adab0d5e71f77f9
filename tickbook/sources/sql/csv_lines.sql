-- The non-empty lines of each CSV file.
SELECT folder, left(file_name, -4) AS table_name,
       [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> ''] AS lines
FROM csv_files
WHERE ends_with(file_name, '.csv')

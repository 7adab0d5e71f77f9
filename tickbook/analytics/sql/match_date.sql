-- The date in each recording's name.
-- uses: recording_catalog
SELECT file_name, date_text, match_date FROM recording_catalog

-- The size and hashes of each recording.
-- uses: recording_catalog
SELECT file_name, modified_at, size_bytes, match_id, sha256 FROM recording_catalog JOIN recordings USING (file_name)

-- The fetch list after a sync.
-- uses: new_recordings
SELECT * FROM new_recordings

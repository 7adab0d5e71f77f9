-- The events of accepted logs with their match.
-- uses: log_events, log_admission
SELECT e.*, match_id FROM log_events e JOIN log_admission USING (file_name) WHERE status = 'accepted'

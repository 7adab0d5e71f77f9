-- Distinct log lines with their log's admission.
-- uses: log_admission
SELECT DISTINCT file_name, seq, line, match_id, match_date, status FROM event_log JOIN log_admission USING (file_name)

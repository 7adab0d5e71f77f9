-- The logged starts of rounds.
-- uses: log_events
SELECT file_name, seq, event_name, tick FROM log_events WHERE event_name = 'round_start'

-- Events found by three parts of names.
-- uses: log_events
SELECT pattern, file_name, seq, event_name, tick, event_name = pattern AS is_exact
FROM (SELECT *, unnest(['round_start', 'player_connect', 'bomb_']) AS pattern FROM log_events)
WHERE contains(event_name, pattern)

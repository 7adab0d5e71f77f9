-- Rows and ticks per accepted match and event type.
-- uses: accepted_events
SELECT match_id, event_name AS table_name, count(*) AS row_count, min(tick) AS first_tick, max(tick) AS last_tick
FROM accepted_events
GROUP BY ALL

-- The first start announcement of each match.
SELECT match_id, min(tick) AS start_tick
FROM round_markers
WHERE event_name = 'round_announce_match_start'
GROUP BY match_id

-- The rows of each match after accepted logs have replaced stored matches.
-- uses: accepted_events
WITH held AS (
    SELECT match_id, 'parse_header' AS event_name FROM parse_header
    UNION ALL SELECT match_id, 'parse_players' FROM parse_players
    UNION ALL SELECT match_id, 'player_death' FROM player_death
    UNION ALL SELECT match_id, 'player_hurt' FROM player_hurt
    UNION ALL SELECT match_id, 'round_end' FROM round_end
), merged AS (
    SELECT match_id, if(match_id IN (SELECT match_id FROM held), 'replaced', 'inserted') AS action, event_name
    FROM log_admission LEFT JOIN accepted_events USING (match_id)
    WHERE status = 'accepted'
    UNION ALL
    SELECT match_id, 'kept', event_name
    FROM held
    WHERE match_id NOT IN (SELECT match_id FROM log_admission WHERE status = 'accepted')
)
SELECT match_id, action,
       count(*) FILTER (event_name = 'parse_header') AS header_rows,
       count(*) FILTER (event_name = 'parse_players') AS roster_rows,
       count(*) FILTER (event_name = 'player_death') AS death_rows,
       count(*) FILTER (event_name = 'player_hurt') AS hurt_rows,
       count(*) FILTER (event_name = 'round_end') AS round_rows
FROM merged
GROUP BY ALL

-- The roster's side against the teams that were joined.
-- uses: team_changes, match_start_tick
WITH joined AS (
    SELECT match_id, steamid,
           arg_max(if(team = 2, 'T', 'CT'), tick) FILTER (tick <= start_tick) AS side_at_start,
           arg_max(if(team = 2, 'T', 'CT'), tick) AS side_at_end
    FROM team_changes LEFT JOIN match_start_tick USING (match_id)
    GROUP BY ALL
)
SELECT match_id, user_id, steamid, starting_side, side_at_start, side_at_end,
       CASE WHEN starting_side IS NULL OR side_at_start IS NULL THEN 'unknown'
            WHEN starting_side = side_at_start THEN 'start'
            WHEN starting_side = side_at_end THEN 'after_swap'
            ELSE 'wrong' END AS verdict
FROM parse_players LEFT JOIN joined USING (match_id, steamid)
WHERE steamid <> 0

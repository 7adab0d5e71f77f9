-- Each starter's result in each match that has a score.
-- uses: team_changes, match_start_tick, final_scores
WITH starters AS (
    SELECT match_id, steamid, if(arg_max(team, tick) = 2, 't', 'ct') AS team
    FROM team_changes JOIN match_start_tick USING (match_id)
    WHERE tick <= start_tick
    GROUP BY match_id, steamid
)
SELECT match_id, steamid, team,
       if(team = 't', t_score, ct_score) AS rounds_won,
       if(team = 't', ct_score, t_score) AS rounds_lost,
       CASE sign(rounds_won - rounds_lost) WHEN 1 THEN 'win' WHEN -1 THEN 'loss' ELSE 'draw' END AS result
FROM starters JOIN final_scores USING (match_id)
WHERE t_score + ct_score > 0

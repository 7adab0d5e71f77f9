-- Each team's longest run and deepest deficit.
-- uses: round_halves
WITH seen AS (
    SELECT match_id, team, round_no,
           if(team = 't', t_score, ct_score) AS own, if(team = 't', ct_score, t_score) AS other,
           max(if(winner_starting_side = team, 0, round_no)) OVER (PARTITION BY match_id, team ORDER BY round_no)
               AS last_not_won
    FROM (SELECT *, unnest(['t', 'ct']) AS team FROM round_halves)
)
SELECT match_id, team, max(own) AS rounds_won, max(round_no - last_not_won) AS longest_streak,
       greatest(max(other - own), 0) AS max_deficit, max_deficit >= 5 AND max(own) > max(other) AS comeback
FROM seen
GROUP BY match_id, team

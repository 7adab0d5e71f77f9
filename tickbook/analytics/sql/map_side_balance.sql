-- Wins of both sides per map.
-- uses: match_start_tick
SELECT coalesce(h.map_name, 'unknown') AS map_name, count(DISTINCT match_id) AS matches, count(*) AS rounds,
       count(*) FILTER (winner = 2) AS t_wins, count(*) FILTER (winner = 3) AS ct_wins,
       t_wins / rounds AS t_win_rate,
       count(*) FILTER (reason = 1) AS exploded, count(*) FILTER (reason = 7) AS defused,
       count(*) FILTER (reason IN (8, 9)) AS eliminated, count(*) FILTER (reason = 12) AS timed_out
FROM round_end JOIN match_start_tick USING (match_id) LEFT JOIN parse_header h USING (match_id)
WHERE tick > start_tick AND winner IN (2, 3)
GROUP BY 1

-- The score table once all results have arrived.
-- uses: round_halves
SELECT match_id, count(*) AS rounds, max(tick) AS last_tick,
       count(*) FILTER (half = 1 AND winner_starting_side = 't') AS t_first_half,
       count(*) FILTER (half = 1 AND winner_starting_side = 'ct') AS ct_first_half,
       count(*) FILTER (half = 2 AND winner_starting_side = 't') AS t_second_half,
       count(*) FILTER (half = 2 AND winner_starting_side = 'ct') AS ct_second_half
FROM round_halves
GROUP BY match_id

-- Deaths after the warm-up.
-- uses: match_start_tick
SELECT d.* FROM player_death d JOIN match_start_tick USING (match_id) WHERE tick > start_tick

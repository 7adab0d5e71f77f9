-- Enemy kills with the round in which they were made.
-- uses: enemy_kills, round_spans
SELECT k.*, end_tick
FROM enemy_kills k JOIN round_spans r ON r.match_id = k.match_id AND tick > after_tick AND tick <= end_tick

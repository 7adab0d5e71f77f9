-- Rounds per match and winner code before the swap.
-- uses: half_scores
SELECT * EXCLUDE (half) FROM half_scores WHERE half = 1

-- Rounds per match and winner code after the swap.
-- uses: half_scores
SELECT * EXCLUDE (half) FROM half_scores WHERE half = 2

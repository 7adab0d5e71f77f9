-- The team for which each round counts.
-- uses: round_halves
SELECT match_id, round_no, winner, winner_starting_side FROM round_halves

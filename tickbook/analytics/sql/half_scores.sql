-- Rounds per match, half and winner code.
-- uses: round_halves
SELECT match_id, half, winner, winner_starting_side, count(*) AS rounds
FROM round_halves
WHERE winner IS NOT NULL
GROUP BY ALL

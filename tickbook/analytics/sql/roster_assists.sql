-- The roster with assists.
-- uses: scoreboard
SELECT r.*, assist FROM parse_players r JOIN scoreboard USING (match_id, user_id)

-- The roster with kills and deaths.
-- uses: scoreboard
SELECT r.*, kill_teammates, headshot_kills, kills, death, headshot_deaths
FROM parse_players r JOIN scoreboard USING (match_id, user_id)

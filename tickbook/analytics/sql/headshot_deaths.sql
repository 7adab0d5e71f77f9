-- The victims of a headshot.
-- uses: death_summary
SELECT match_id, player_steamid, headshot_deaths FROM death_summary WHERE headshot_deaths > 0

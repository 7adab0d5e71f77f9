-- Live deaths per match and victim.
-- uses: death_summary
SELECT match_id, player_steamid, death FROM death_summary

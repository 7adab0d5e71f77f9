-- Kills, deaths and assists of each roster row.
-- uses: kill_summary, death_summary, assist_counts
SELECT r.match_id, steamid, name, user_id, kill_teammates, headshot_kills, kills, death, headshot_deaths, assist
FROM parse_players r
LEFT JOIN kill_summary k ON k.match_id = r.match_id AND k.attacker_steamid = r.steamid
LEFT JOIN death_summary d ON d.match_id = r.match_id AND d.player_steamid = r.steamid
LEFT JOIN assist_counts a ON a.match_id = r.match_id AND a.assister = r.user_id

-- Zero-filled counts per match and listed human player.
-- uses: kill_feed
SELECT match_id, steamid,
       count(*) FILTER (attacker_steamid = steamid) AS gross_kills,
       count(*) FILTER (attacker_steamid = steamid AND team_kill) AS team_kills,
       gross_kills - 2 * team_kills AS kills,
       count(*) FILTER (attacker_steamid = steamid AND headshot) AS headshot_kills,
       count(*) FILTER (player_steamid = steamid) AS deaths,
       count(*) FILTER (assister_steamid = steamid) AS assists
FROM player_sides LEFT JOIN kill_feed USING (match_id)
WHERE steamid <> 0
GROUP BY match_id, steamid

-- Live deaths with both sides and the assister's steamid.
-- uses: live_deaths, player_sides
SELECT d.match_id, tick, attacker_steamid, player_steamid, weapon, headshot,
       a.side AS attacker_side, v.side AS player_side,
       coalesce(a.side = v.side, false) AS team_kill, r.steamid AS assister_steamid
FROM live_deaths d
LEFT JOIN player_sides a ON a.match_id = d.match_id AND a.steamid = d.attacker_steamid
LEFT JOIN player_sides v ON v.match_id = d.match_id AND v.steamid = d.player_steamid
LEFT JOIN parse_players r ON r.match_id = d.match_id AND r.user_id = nullif(d.assister, 0)

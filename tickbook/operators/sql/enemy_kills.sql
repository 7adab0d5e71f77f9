-- Deaths between players of different known sides.
-- uses: player_sides
SELECT d.*, a.side AS attacker_side
FROM player_death d
JOIN player_sides a ON a.match_id = d.match_id AND a.steamid = d.attacker_steamid
JOIN player_sides v ON v.match_id = d.match_id AND v.steamid = d.player_steamid
WHERE a.side <> v.side

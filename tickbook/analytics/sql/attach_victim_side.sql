-- Deaths with the victim's side.
-- uses: player_sides
SELECT d.*, side AS player_side
FROM player_death d LEFT JOIN player_sides s ON s.match_id = d.match_id AND steamid = player_steamid

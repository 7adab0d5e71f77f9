-- Deaths within one side.
-- uses: attach_attacker_side
SELECT d.*, side AS player_side
FROM attach_attacker_side d JOIN player_sides s ON s.match_id = d.match_id AND steamid = player_steamid
WHERE side = attacker_side

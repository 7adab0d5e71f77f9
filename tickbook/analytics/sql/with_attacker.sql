-- Deaths whose attacker is not 0.
SELECT * FROM player_death WHERE attacker_steamid IS NULL OR attacker_steamid <> 0

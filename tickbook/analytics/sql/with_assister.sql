-- Deaths whose assister is not 0.
SELECT * FROM player_death WHERE assister IS NULL OR assister <> 0

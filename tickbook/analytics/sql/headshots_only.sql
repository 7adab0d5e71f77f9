-- Deaths by a headshot.
SELECT * FROM player_death WHERE headshot

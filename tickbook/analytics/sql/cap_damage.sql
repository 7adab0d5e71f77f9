-- Hits with their capped damage.
SELECT *, if(dmg_health > 100, 100, dmg_health) AS capped_health, if(dmg_armor > 100, 100, dmg_armor) AS capped_armor
FROM player_hurt

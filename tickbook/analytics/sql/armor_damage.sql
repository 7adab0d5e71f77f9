-- Capped live armor damage per match and attacker.
-- uses: damage_totals
SELECT * EXCLUDE (tot_dmg_health) FROM damage_totals

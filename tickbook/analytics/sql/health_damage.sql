-- Capped live health damage per match and attacker.
-- uses: damage_totals
SELECT * EXCLUDE (tot_dmg_armor) FROM damage_totals

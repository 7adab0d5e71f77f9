-- Capped live damage per match and attacker.
-- uses: live_hits
SELECT match_id, attacker_steamid, sum(health)::BIGINT AS tot_dmg_health, sum(armor)::BIGINT AS tot_dmg_armor
FROM live_hits
WHERE attacker_steamid <> 0
GROUP BY ALL

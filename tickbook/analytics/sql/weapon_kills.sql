-- Live kills per match, attacker and weapon.
-- uses: live_deaths
SELECT match_id, attacker_steamid, weapon, count(*) AS kills
FROM live_deaths
WHERE attacker_steamid IS NOT NULL AND weapon IS NOT NULL
GROUP BY ALL

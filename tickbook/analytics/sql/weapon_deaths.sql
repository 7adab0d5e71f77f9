-- Live deaths per match, victim and weapon.
-- uses: live_deaths
SELECT match_id, player_steamid, weapon, count(*) AS deaths
FROM live_deaths
WHERE player_steamid IS NOT NULL AND weapon IS NOT NULL
GROUP BY ALL

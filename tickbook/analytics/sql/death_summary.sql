-- Deaths and headshot deaths per match and victim.
-- uses: live_deaths
SELECT match_id, player_steamid, count(*) AS death,
       count(*) FILTER (headshot AND (attacker_steamid IS NULL OR attacker_steamid <> 0)) AS headshot_deaths
FROM live_deaths
WHERE player_steamid IS NOT NULL
GROUP BY ALL

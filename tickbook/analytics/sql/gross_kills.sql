-- Live deaths per match and human attacker.
-- uses: live_deaths
SELECT match_id, attacker_steamid, count(*) AS gross_kills FROM live_deaths WHERE attacker_steamid <> 0 GROUP BY ALL

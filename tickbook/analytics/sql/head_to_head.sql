-- The record between each two players.
-- uses: live_deaths
SELECT least(attacker_steamid, player_steamid) AS steamid_a, greatest(attacker_steamid, player_steamid) AS steamid_b,
       count(*) FILTER (attacker_steamid < player_steamid) AS a_kills,
       count(*) FILTER (attacker_steamid > player_steamid) AS b_kills, count(DISTINCT match_id) AS matches
FROM live_deaths
WHERE attacker_steamid <> 0 AND player_steamid <> 0 AND attacker_steamid <> player_steamid
GROUP BY ALL

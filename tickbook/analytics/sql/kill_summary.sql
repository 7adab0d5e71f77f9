-- Team kills, headshot kills and net kills per match and attacker.
-- uses: kill_feed
SELECT match_id, attacker_steamid,
       count(*) FILTER (team_kill) AS kill_teammates,
       count(*) FILTER (headshot) AS headshot_kills,
       count(*) - 2 * kill_teammates AS kills
FROM kill_feed
WHERE attacker_steamid <> 0
GROUP BY match_id, attacker_steamid

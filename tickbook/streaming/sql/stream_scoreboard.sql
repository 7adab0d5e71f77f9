-- The scoreboard table once all deaths have arrived.
-- uses: kill_summary, death_summary
SELECT match_id, steamid, coalesce(kills, 0) AS kills, coalesce(kill_teammates, 0) AS kill_teammates,
       coalesce(headshot_kills, 0) AS headshot_kills, coalesce(death, 0) AS death
FROM (SELECT *, attacker_steamid AS steamid FROM kill_summary)
FULL JOIN (SELECT *, player_steamid AS steamid FROM death_summary) USING (match_id, steamid)
WHERE steamid <> 0

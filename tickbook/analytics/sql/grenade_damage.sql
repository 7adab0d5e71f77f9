-- Grenades thrown and their damage, per match and player.
-- uses: live_hits
WITH deeds AS (
    SELECT match_id, player_steamid AS steamid, event_name AS deed, 0 AS health, EXISTS (
        SELECT 1 FROM player_hurt h
        WHERE h.match_id = g.match_id AND h.tick = g.tick
          AND h.attacker_steamid = g.player_steamid AND weapon = 'hegrenade'
    ) AS hit
    FROM grenade_events g JOIN match_start_tick USING (match_id)
    WHERE tick > start_tick AND event_name IN ('flashbang_detonate', 'smokegrenade_detonate', 'hegrenade_detonate')
    UNION ALL
    SELECT match_id, attacker_steamid, weapon, health, false FROM live_hits WHERE weapon IN ('hegrenade', 'inferno')
)
SELECT match_id, steamid,
       count(*) FILTER (deed = 'flashbang_detonate') AS flashes,
       count(*) FILTER (deed = 'smokegrenade_detonate') AS smokes,
       count(*) FILTER (deed = 'hegrenade_detonate') AS explosives,
       count(*) FILTER (deed = 'hegrenade_detonate' AND hit) AS explosives_that_hit,
       sum(if(deed = 'hegrenade', health, 0))::BIGINT AS explosive_damage,
       sum(if(deed = 'inferno', health, 0))::BIGINT AS fire_damage
FROM deeds
WHERE steamid <> 0
GROUP BY ALL

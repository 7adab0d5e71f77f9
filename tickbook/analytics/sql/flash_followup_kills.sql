-- Flashes followed within 192 ticks by a kill for the thrower's side.
-- uses: enemy_kills, match_start_tick
WITH thrown AS (
    SELECT DISTINCT g.match_id, tick, steamid, side
    FROM grenade_events g
    JOIN match_start_tick USING (match_id)
    JOIN player_sides s ON s.match_id = g.match_id AND s.steamid = g.player_steamid
    WHERE event_name = 'flashbang_detonate' AND tick > start_tick AND steamid <> 0 AND side IS NOT NULL
)
SELECT steamid, count(*) AS flashes, count(*) FILTER (followed) AS followed_flashes,
       followed_flashes / flashes AS follow_rate
FROM (
    SELECT steamid, EXISTS (
        SELECT 1 FROM enemy_kills k
        WHERE k.match_id = f.match_id AND k.attacker_side = f.side AND k.tick - f.tick BETWEEN 0 AND 192
    ) AS followed
    FROM thrown f
)
GROUP BY steamid

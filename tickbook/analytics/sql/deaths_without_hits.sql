-- Deaths with no hit on their tick.
SELECT DISTINCT match_id, tick, player_steamid,
       (SELECT max(h.tick) FROM player_hurt h
        WHERE h.match_id = d.match_id AND h.player_steamid = d.player_steamid AND h.tick < d.tick) AS last_hit_tick
FROM player_death d ANTI JOIN player_hurt USING (match_id, tick, player_steamid)
WHERE player_steamid <> 0

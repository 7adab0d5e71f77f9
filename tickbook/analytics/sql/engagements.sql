-- Bursts of hits by one player on another.
-- uses: live_hits
WITH paused AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY match_id, attacker_steamid, player_steamid ORDER BY tick) AS pause
    FROM live_hits
    WHERE attacker_steamid <> 0 AND player_steamid <> 0 AND attacker_steamid <> player_steamid
), numbered AS (
    SELECT *, count(*) FILTER (pause > 128)
                  OVER (PARTITION BY match_id, attacker_steamid, player_steamid ORDER BY tick) AS burst
    FROM paused
), bursts AS (
    SELECT match_id, attacker_steamid, player_steamid, min(tick) AS first_tick, max(tick) AS last_tick,
           count(*) AS hits, sum(health)::BIGINT AS damage
    FROM numbered
    GROUP BY match_id, attacker_steamid, player_steamid, burst
)
SELECT *, EXISTS (
    SELECT 1 FROM player_death d
    WHERE d.match_id = b.match_id AND d.attacker_steamid = b.attacker_steamid
      AND d.player_steamid = b.player_steamid AND d.tick BETWEEN b.first_tick AND b.last_tick
) AS fatal
FROM bursts b

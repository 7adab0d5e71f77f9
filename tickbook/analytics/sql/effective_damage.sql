-- Health removed beside capped damage, per match and attacker.
-- uses: round_spans
WITH applied AS (
    SELECT h.match_id, attacker_steamid, dmg_health,
           coalesce(sum(dmg_health) OVER (
               PARTITION BY h.match_id, end_tick, player_steamid ORDER BY tick, attacker_steamid NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lost_before
    FROM player_hurt h JOIN round_spans r ON r.match_id = h.match_id AND tick > after_tick AND tick <= end_tick
    WHERE dmg_health > 0 AND player_steamid <> 0
)
SELECT match_id, attacker_steamid, count(*) AS hits, sum(least(dmg_health, 100))::BIGINT AS capped_damage,
       sum(least(dmg_health, greatest(100 - lost_before, 0)))::BIGINT AS effective_damage
FROM applied
WHERE attacker_steamid <> 0
GROUP BY ALL

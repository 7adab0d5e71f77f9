-- The damage table once all hits have arrived.
-- uses: live_hits
SELECT attacker_steamid AS steamid, weapon, count(*) AS hits, count(*) FILTER (hitgroup = 1) AS head_hits,
       sum(health)::BIGINT AS tot_dmg_health, sum(armor)::BIGINT AS tot_dmg_armor
FROM live_hits
WHERE attacker_steamid <> 0 AND weapon IS NOT NULL
GROUP BY ALL

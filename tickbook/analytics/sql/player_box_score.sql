-- Kills, damage and awards per match and player.
-- uses: player_lines, damage_totals
SELECT *, damage / nullif(rounds, 0) AS damage_per_round
FROM (
    SELECT p.match_id, steamid, kills, deaths, assists, coalesce(tot_dmg_health, 0) AS damage,
           (SELECT count(*) FROM player_events e
            WHERE e.match_id = p.match_id AND e.player_steamid = p.steamid
              AND event_name = 'round_mvp' AND tick > start_tick) AS mvps,
           (SELECT count(*) FROM round_end r WHERE r.match_id = p.match_id AND tick > start_tick) AS rounds
    FROM player_lines p
    LEFT JOIN match_start_tick USING (match_id)
    LEFT JOIN damage_totals d ON d.match_id = p.match_id AND d.attacker_steamid = p.steamid
)

-- Harm to teammates per player.
-- uses: live_hits, live_deaths, player_sides
WITH harm AS (
    SELECT match_id, attacker_steamid, player_steamid, health, false AS fatal FROM live_hits
    UNION ALL
    SELECT match_id, attacker_steamid, player_steamid, 0, true FROM live_deaths
), friendly AS (
    SELECT h.*, count(*) FILTER (fatal) OVER (PARTITION BY h.match_id, attacker_steamid) AS match_kills
    FROM harm h
    JOIN player_sides a ON a.match_id = h.match_id AND a.steamid = h.attacker_steamid
    JOIN player_sides v ON v.match_id = h.match_id AND v.steamid = h.player_steamid
    WHERE a.side = v.side AND attacker_steamid NOT IN (0, player_steamid)
)
SELECT attacker_steamid AS steamid, count(*) FILTER (NOT fatal) AS team_hits, sum(health)::BIGINT AS team_damage,
       count(*) FILTER (fatal) AS team_kills, count(DISTINCT match_id) FILTER (fatal) AS matches_with_team_kill,
       max(match_kills) AS worst_match_kills
FROM friendly
GROUP BY ALL

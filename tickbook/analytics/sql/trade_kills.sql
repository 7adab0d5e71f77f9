-- Kills that avenge, and deaths that are avenged, within 320 ticks.
-- uses: enemy_kills, match_start_tick
WITH kills AS (
    SELECT DISTINCT match_id, tick, attacker_steamid, player_steamid
    FROM enemy_kills JOIN match_start_tick USING (match_id)
    WHERE tick > start_tick
), roles AS (
    SELECT match_id, attacker_steamid AS steamid, true AS made, EXISTS (
        SELECT 1 FROM kills o
        WHERE o.match_id = k.match_id AND o.attacker_steamid = k.player_steamid AND k.tick - o.tick BETWEEN 1 AND 320
    ) AS traded
    FROM kills k
    UNION ALL
    SELECT match_id, player_steamid, false, EXISTS (
        SELECT 1 FROM kills o
        WHERE o.match_id = k.match_id AND o.player_steamid = k.attacker_steamid AND o.tick - k.tick BETWEEN 1 AND 320
    )
    FROM kills k
)
SELECT match_id, steamid,
       count(*) FILTER (made) AS enemy_kills, count(*) FILTER (made AND traded) AS trade_kills,
       count(*) FILTER (NOT made) AS enemy_deaths, count(*) FILTER (NOT made AND traded) AS traded_deaths
FROM roles
GROUP BY ALL

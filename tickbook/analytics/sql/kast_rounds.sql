-- Rounds with a kill, an assist, survival or a trade, per match and player.
-- uses: round_kills
WITH placed AS (
    SELECT d.*, end_tick
    FROM player_death d JOIN round_spans r ON r.match_id = d.match_id AND tick > after_tick AND tick <= end_tick
), useful AS (
    SELECT match_id, end_tick, attacker_steamid AS steamid FROM round_kills
    UNION
    SELECT d.match_id, end_tick, steamid
    FROM placed d JOIN parse_players p ON p.match_id = d.match_id AND p.user_id = nullif(d.assister, 0)
    UNION
    SELECT match_id, end_tick, k.player_steamid
    FROM round_kills k JOIN round_kills o USING (match_id, end_tick)
    WHERE o.player_steamid = k.attacker_steamid AND o.tick - k.tick BETWEEN 1 AND 320
)
SELECT match_id, steamid, count(*) AS rounds, count(*) FILTER (helped OR died IS NULL) AS kast_rounds,
       count(*) FILTER (helped OR died IS NULL) / count(*) AS kast
FROM player_sides
JOIN round_spans USING (match_id)
LEFT JOIN (SELECT *, true AS helped FROM useful) USING (match_id, end_tick, steamid)
LEFT JOIN (SELECT DISTINCT match_id, end_tick, player_steamid AS steamid, true AS died FROM placed)
    USING (match_id, end_tick, steamid)
WHERE steamid <> 0 AND side IS NOT NULL
GROUP BY match_id, steamid

-- First kills of rounds, made and suffered.
-- uses: round_kills
WITH openings AS (
    SELECT * FROM round_kills
    QUALIFY row_number() OVER (PARTITION BY match_id, end_tick ORDER BY tick, attacker_steamid, player_steamid) = 1
)
SELECT match_id, steamid, count(*) FILTER (won) AS opening_kills, count(*) FILTER (NOT won) AS opening_deaths,
       opening_kills / count(*) AS success_rate
FROM (
    SELECT match_id, attacker_steamid AS steamid, true AS won FROM openings
    UNION ALL
    SELECT match_id, player_steamid, false FROM openings
)
GROUP BY match_id, steamid

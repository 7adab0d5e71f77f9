-- Rounds by number of enemies killed, per player.
-- uses: round_kills
SELECT steamid, count(*) FILTER (tally = 1) AS rounds_1k, count(*) FILTER (tally = 2) AS rounds_2k,
       count(*) FILTER (tally = 3) AS rounds_3k, count(*) FILTER (tally = 4) AS rounds_4k,
       count(*) FILTER (tally >= 5) AS rounds_5k
FROM (
    SELECT match_id, end_tick, attacker_steamid AS steamid, count(DISTINCT player_steamid) AS tally
    FROM round_kills
    GROUP BY ALL
)
GROUP BY steamid

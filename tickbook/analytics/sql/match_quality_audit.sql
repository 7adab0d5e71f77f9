-- What each match holds and lacks.
-- uses: live_deaths
WITH matches AS (
    SELECT match_id AS id FROM parse_header
    UNION SELECT match_id FROM parse_players
    UNION SELECT match_id FROM player_death
    UNION SELECT match_id FROM round_end
    UNION SELECT match_id FROM round_markers
), counted AS (
    SELECT id AS match_id, id IN (SELECT match_id FROM parse_header) AS has_header,
           (SELECT count(*) FROM parse_players WHERE match_id = id) AS roster_rows,
           (SELECT count(*) FROM (
               SELECT steamid FROM parse_players WHERE match_id = id GROUP BY steamid HAVING count(*) > 1
           )) AS repeated_steamids,
           (SELECT count(*) FROM round_markers
            WHERE match_id = id AND event_name = 'round_announce_match_start') AS starts,
           (SELECT count(*) FROM round_end WHERE match_id = id) AS rounds,
           (SELECT count(*) FROM round_end WHERE match_id = id AND coalesce(winner, 0) NOT IN (2, 3)) AS odd_winners,
           (SELECT count(*) FROM player_death WHERE match_id = id) AS deaths,
           (SELECT count(*) FROM player_death WHERE match_id = id)
               - (SELECT count(*) FROM live_deaths WHERE match_id = id) AS warmup_deaths,
           (SELECT count(DISTINCT nullif(attacker_steamid, 0))
            FROM player_death d ANTI JOIN parse_players p ON p.match_id = d.match_id AND steamid = attacker_steamid
            WHERE d.match_id = id) AS unlisted_attackers
    FROM matches
)
SELECT *, has_header AND roster_rows > 0 AND rounds > 0 AND deaths > warmup_deaths AS usable FROM counted

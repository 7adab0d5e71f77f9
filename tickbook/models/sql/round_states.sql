-- The state of each decided round at each tick with a death before its end.
-- uses: round_spans, team_changes
WITH placed AS (
    SELECT d.match_id, d.tick, player_steamid, team, after_tick, end_tick, winner
    FROM player_death d
    JOIN round_spans r ON r.match_id = d.match_id AND d.tick > after_tick AND d.tick < end_tick AND winner IN (2, 3)
    ASOF LEFT JOIN team_changes c ON c.match_id = d.match_id AND c.steamid = d.player_steamid AND c.tick <= d.tick
)
SELECT s.match_id, s.tick,
       (count(DISTINCT e.player_steamid) FILTER (e.team = 2))::INT AS t_dead,
       (count(DISTINCT e.player_steamid) FILTER (e.team = 3))::INT AS ct_dead,
       EXISTS (SELECT 1 FROM player_events b
               WHERE b.match_id = s.match_id AND event_name = 'bomb_planted'
                 AND b.tick > s.after_tick AND b.tick <= s.tick) AS planted,
       s.winner = 2 AS t_won, s.match_id SIMILAR TO '.*[0-3]' AS is_test
FROM placed s JOIN placed e ON e.match_id = s.match_id AND e.end_tick = s.end_tick AND e.tick <= s.tick
GROUP BY s.match_id, s.tick, s.after_tick, s.winner

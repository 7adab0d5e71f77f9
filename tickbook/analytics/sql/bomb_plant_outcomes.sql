-- What follows a round's first plant, per map and site.
-- uses: round_spans
WITH placed AS (
    SELECT e.*, end_tick, winner
    FROM player_events e JOIN round_spans r ON r.match_id = e.match_id AND tick > after_tick AND tick <= end_tick
), plants AS (
    SELECT * FROM placed
    WHERE event_name = 'bomb_planted' AND site IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, end_tick ORDER BY tick, site) = 1
), followed AS (
    SELECT *, (SELECT list(event_name) FROM placed e
               WHERE e.match_id = p.match_id AND e.end_tick = p.end_tick AND e.tick > p.tick) AS later
    FROM plants p
)
SELECT coalesce(h.map_name, 'unknown') AS map_name, site, count(*) AS plants,
       count(*) FILTER (list_contains(later, 'bomb_defused')) AS defused,
       count(*) FILTER (list_contains(later, 'bomb_exploded')) AS exploded,
       count(*) FILTER (winner = 2) AS t_wins, avg(end_tick - tick) / 64 AS mean_seconds_to_end
FROM followed LEFT JOIN parse_header h USING (match_id)
GROUP BY 1, 2

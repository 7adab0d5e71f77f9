-- Each round with what happened in it.
-- uses: round_spans
SELECT match_id, end_tick, open_tick, (end_tick - open_tick) / 64 AS seconds, winner,
       (SELECT count(*) FROM player_death e
        WHERE e.match_id = r.match_id AND tick > after_tick AND tick <= end_tick) AS deaths,
       (SELECT count(*) FROM player_hurt e
        WHERE e.match_id = r.match_id AND tick > after_tick AND tick <= end_tick) AS hits,
       (SELECT min(tick) FROM player_events e
        WHERE e.match_id = r.match_id AND tick > after_tick AND tick <= end_tick
          AND event_name = 'bomb_planted') AS plant_tick
FROM round_spans r

-- The games of each recording.
WITH games AS (
    SELECT match_id, row_number() OVER in_order AS game_no, tick AS begin_tick, lead(tick) OVER in_order AS next_tick
    FROM (SELECT DISTINCT match_id, tick FROM round_markers WHERE event_name = 'begin_new_match')
    WINDOW in_order AS (PARTITION BY match_id ORDER BY tick)
)
SELECT *,
       (SELECT count(*) FROM round_end e
        WHERE e.match_id = g.match_id AND tick >= begin_tick AND (tick < next_tick OR next_tick IS NULL)) AS rounds,
       (SELECT count(*) FROM player_death e
        WHERE e.match_id = g.match_id AND tick >= begin_tick AND (tick < next_tick OR next_tick IS NULL)) AS deaths
FROM games g
